"""Structured Streaming jobs: continuous processing and running counts."""
