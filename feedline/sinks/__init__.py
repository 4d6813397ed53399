"""Sinks: topics, Parquet and ORC folders, the console and keyed tables."""
