"""Restartable Structured Streaming jobs over incoming Parquet blocks."""
