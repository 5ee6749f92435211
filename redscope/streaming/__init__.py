"""Structured Streaming versions of the labelling, scoring and preparation jobs."""
