"""Structured Streaming jobs that tolerate late data, duplicate messages and restarts."""
