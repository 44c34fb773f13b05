"""Sinks that stay consistent when a job is interrupted or a batch is retried.

Parquet data is written to a hidden directory and committed with a single rename. Like streaming
checkpoints, this requires a file system with atomic directory renames, and one writer per table.
"""
