"""Structured Streaming jobs with restartable, idempotent table sinks."""
