"""A mobile operator's data warehouse, built and queried with Spark."""

__version__ = "0.1.0"
