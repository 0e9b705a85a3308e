"""Structured Streaming jobs: the recurring loads and running aggregates."""
