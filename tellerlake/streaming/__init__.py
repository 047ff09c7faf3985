"""Restartable Structured Streaming flows that keep Parquet tables up to date."""
