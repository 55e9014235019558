"""Spark jobs that turn captured job-board pages into a clean table of postings, and analyse it."""

__version__ = "0.1.0"
