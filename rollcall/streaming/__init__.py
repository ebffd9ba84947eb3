"""Structured Streaming jobs. Late data is never dropped, and batch boundaries and restarts do not affect results."""
