"""Storage layer: staged intermediate tables and sets of Parquet tables that are committed atomically."""
