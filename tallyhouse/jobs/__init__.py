"""Idempotent batch jobs that move data between the layers of a lake."""
