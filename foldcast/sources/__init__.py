"""Readers and writers for Parquet tables, CSV files, uploads, stored tables and checkpoints."""
