"""Predefined queries. Each takes a SparkSession and a folder of raw Parquet feeds, and returns a DataFrame.

Queries that run a job write its tables to a temporary folder under `spark.checkpoint.dir`. To retain those tables, call
the job in `feedhouse.jobs` with your own output folder.
"""
