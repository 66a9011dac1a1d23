"""Structured Streaming jobs that keep Silver and state tables current."""
