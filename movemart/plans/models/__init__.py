"""Predictions, forecasts, segments and anomaly scores."""
