"""Row-level and aggregate column expressions composed from built-in Spark functions."""
