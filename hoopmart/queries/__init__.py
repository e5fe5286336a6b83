"""Job entry points that each take a SparkSession and a dataset folder and return a DataFrame.

The dataset folder is read-only. Jobs write any output to a new folder under ``spark.checkpoint.dir``, so these
functions show a job's effect on the dataset's tables without modifying them.
"""
