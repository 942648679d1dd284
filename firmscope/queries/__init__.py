"""Predefined queries, each taking a SparkSession and a folder of input tables.

Each query applies operators and jobs to the inputs and returns a DataFrame. Queries that write
tables use a new warehouse on shared storage. A module's companion `*_sql.py` defines equivalent
DuckDB SQL over the same tables, and the tests compare the two results.
"""
