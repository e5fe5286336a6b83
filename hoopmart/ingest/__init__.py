"""Ingest raw box scores and season listings as records, and export records back to the raw format."""
