"""Sales metrics computed directly from the raw invoice lines."""
