"""Validation and ingestion of uploaded CSV files."""
