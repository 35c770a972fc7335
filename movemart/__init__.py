"""PySpark order data mart and related jobs for a business that books moving crews."""

__version__ = "0.1.0"
