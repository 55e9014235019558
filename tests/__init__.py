"""Tests for the jobloom package."""
