"""Structured Streaming jobs that keep tables current as new rows arrive."""
