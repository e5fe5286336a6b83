"""Data quality checks for constraint violations and drift between stores."""
