"""Readers and writers for input tables, shards, the canonical dataset and the cursor table."""
