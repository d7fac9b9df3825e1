"""Incremental extraction, delivery and analysis of a help line's case data on Apache Spark."""

__version__ = "0.1.0"
