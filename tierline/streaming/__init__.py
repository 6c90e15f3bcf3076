"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame from any source and returns the started query. Spark may replay
the last micro-batch after a failure, so all writes are idempotent. No job drops late data.
"""
