"""Structured Streaming jobs: the threshold monitor and continuous staging."""
