"""Structured Streaming jobs that keep warehouse tables current, even with arbitrarily late data."""
