"""Data sources and sinks: input files, relational databases and the warehouse."""
