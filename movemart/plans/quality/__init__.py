"""Data quality audits for input issues that duplicate or drop rows and amounts in the order mart."""
