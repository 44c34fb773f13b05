"""Connectors for topics, database tables and their Parquet-backed equivalents."""
