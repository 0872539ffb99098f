"""Spark jobs that move a retail chain's data between CSV objects, catalog and key-value tables."""

__version__ = "0.1.0"
