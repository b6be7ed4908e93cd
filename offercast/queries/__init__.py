"""Predefined queries. Each takes a SparkSession and the folder of a `Portfolio`, and returns a DataFrame.

Queries write to new folders under `spark.checkpoint.dir`, so calls are isolated from each other. To persist
tables or models across calls, pass the `warehouse`, `folder` or `model_folder` argument that the query
accepts.
"""
