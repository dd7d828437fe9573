"""Structured Streaming jobs: tick ingestion with a lateness cut, insert-only
merges batch by batch, and aggregates maintained from the tick stream."""
