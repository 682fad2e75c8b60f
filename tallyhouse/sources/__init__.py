"""Data sources and storage: input tables, files and warehouse tables."""
