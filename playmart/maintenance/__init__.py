"""Incremental maintenance of warehouse tables, and star schema variants with unique keys."""
