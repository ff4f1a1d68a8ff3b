"""Readers of listing lines, the payload cache and provider answers; CSV report sinks."""
