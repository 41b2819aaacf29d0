"""Runnable jobs.  Each takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame."""
