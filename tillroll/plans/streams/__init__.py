"""Streaming jobs, each run on a replay of an archived feed."""
