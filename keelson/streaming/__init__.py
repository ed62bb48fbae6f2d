"""Structured Streaming forms of the jobs that keep state across micro-batches."""
