"""Data sources and storage: input files, warehouse tables and scratch directories."""
