"""Load, clean and verify short-stay rental data with Apache Spark."""

__version__ = "0.1.0"
