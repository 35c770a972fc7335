"""Output sinks for published tables, text extracts and staged intermediate results."""
