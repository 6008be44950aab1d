"""Data quality checks, impact analysis, and identification of recoverable unmatched plays."""
