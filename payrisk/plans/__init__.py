"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each ``*_sql`` module holds the equivalent DuckDB SQL for the matching PySpark module; the tests compare the results.
"""
