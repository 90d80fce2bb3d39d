"""Batch jobs that write data: extraction, loading, table maintenance and dashboard publishing."""
