"""Structured Streaming versions of the daily roll-up and of forecast scoring."""
