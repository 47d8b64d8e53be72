"""Data sources and storage: datasets, landing zone files and warehouse tables."""
