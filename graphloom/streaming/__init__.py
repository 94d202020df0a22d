"""Structured Streaming jobs: running follower counts, histogram, line ingest."""
