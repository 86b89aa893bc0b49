"""Structured Streaming jobs that update warehouse tables as input arrives."""
