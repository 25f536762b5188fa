"""Data sources and sinks: schema definitions, Parquet tables, message topics, databases and scratch storage."""
