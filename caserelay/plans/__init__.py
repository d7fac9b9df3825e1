"""Batch job definitions.

Each module implements a job as functions or classes over DataFrames and ends with a
``(spark, data_dir)`` entry point that runs it on a folder of Parquet tables. The accompanying
``sql`` modules contain the equivalent DuckDB queries that the tests compare results against.
"""
