"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write tables also take a ``warehouse``. If it is omitted, they do a trial run in a new
scratch warehouse. The ``sql`` directory holds independent reference queries for most results,
which the tests use.
"""
