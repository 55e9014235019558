"""Test data and simple, unoptimized reference implementations for validating query results."""
