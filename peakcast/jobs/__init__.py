"""Batch jobs that persist their results: ingestion, incremental merges, training and weekly scoring."""
