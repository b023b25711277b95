"""Structured Streaming jobs that incrementally update the daily tables."""
