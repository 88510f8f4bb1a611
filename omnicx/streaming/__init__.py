"""Structured Streaming jobs that keep per-pair feature tables current."""
