"""Predefined queries, grouped by subject. Each takes a SparkSession and a directory of input tables.

Queries that write output use a new directory under `spark.checkpoint.dir` and return the data read back.
A `.sql` file named after a query is an independent reference implementation for DuckDB.
"""
