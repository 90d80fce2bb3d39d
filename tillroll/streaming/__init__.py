"""Structured Streaming jobs. Each resumes from a checkpoint and tolerates replayed batches."""
