"""Structured Streaming jobs with exactly-once, write-once outputs."""
