"""Readers and writers: Parquet, CSV, row blocks, pretrained vectors and result tables."""
