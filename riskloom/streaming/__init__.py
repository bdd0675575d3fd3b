"""Structured Streaming jobs that accept arbitrarily late data and produce exactly-once output across restarts."""
