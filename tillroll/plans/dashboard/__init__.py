"""Dashboard datasets, merged from per-batch aggregates or computed exactly from stored sales."""
