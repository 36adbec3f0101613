"""Batch jobs that write to the tick log and bar stores. Each is safe to rerun after a failure."""
