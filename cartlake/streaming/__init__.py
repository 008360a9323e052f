"""Structured Streaming jobs that keep lakehouse tables current between batch loads."""
