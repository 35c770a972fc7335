"""Finance, customer, crew and market reports, computed without approximation."""
