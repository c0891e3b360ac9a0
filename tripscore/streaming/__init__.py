"""Structured Streaming jobs: trip summaries and request scoring."""
