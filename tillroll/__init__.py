"""Retail invoice analytics on Spark: batch and streaming ETL and reporting."""

__version__ = "0.1.0"
