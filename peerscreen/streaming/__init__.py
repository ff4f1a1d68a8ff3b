"""Structured Streaming jobs that keep the cache, listing, metrics and profile current."""
