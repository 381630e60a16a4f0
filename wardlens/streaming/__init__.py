"""Structured Streaming jobs that incrementally update the study tables as rows arrive."""
