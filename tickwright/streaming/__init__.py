"""Structured Streaming jobs. Each can run live, or process available data and resume later."""
