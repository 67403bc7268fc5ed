"""Structured Streaming jobs over card loads and deletions."""
