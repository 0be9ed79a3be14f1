"""A data warehouse for taxi and for-hire trip records, built on PySpark."""

__version__ = "0.1.0"
