"""Row-level utilities: SQL expression builders and array helpers for Arrow batches."""
