"""Named queries. Each takes a SparkSession and a data directory and composes sources, operators and jobs.

Queries that write tables use a new scratch directory. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL over the datasets; the tests compare their results.
"""
