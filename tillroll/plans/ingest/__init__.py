"""Ingestion of raw files, messages and invoice lines into the warehouse."""
