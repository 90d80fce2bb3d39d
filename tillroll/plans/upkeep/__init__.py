"""Table maintenance: merges, repairs and compaction."""
