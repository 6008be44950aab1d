"""Readers for the JSON feeds and the Parquet dataset directory."""
