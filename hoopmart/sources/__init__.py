"""Data sources: directories of Parquet tables, raw files and message topics."""
