"""Structured Streaming jobs that keep stored tables current from the load logs."""
