"""Schema definitions and validating readers for the raw tables."""
