"""Structured Streaming jobs that process incoming pages, shard lines and cursor events."""
