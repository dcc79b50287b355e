"""Profile categorical tables and check their data quality with Spark."""

__version__ = "0.1.0"
