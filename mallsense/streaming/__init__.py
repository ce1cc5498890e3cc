"""Structured Streaming jobs that keep footfall tables current as connection rows arrive."""
