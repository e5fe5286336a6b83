"""A basketball box-score warehouse on Spark: batch loads, streaming, reports and data quality checks."""
