"""Fact tables that make up the order mart. Each can also be used on its own."""
