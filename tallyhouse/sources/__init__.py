"""Data sources and sinks: exports, extracts, the data lake and scratch storage."""
