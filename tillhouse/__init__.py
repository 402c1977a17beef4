"""Tillhouse: a retail sales data warehouse on PySpark, from file ingestion to published data marts."""

__version__ = "0.1.0"
