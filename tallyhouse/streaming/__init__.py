"""Structured Streaming jobs that keep the lake up to date between batch runs."""
