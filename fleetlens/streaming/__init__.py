"""Structured Streaming loads, version-tracked counts and re-scored alerts."""
