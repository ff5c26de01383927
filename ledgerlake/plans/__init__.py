"""Batch jobs, with one package per business domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and the raw table directory. The
other modules implement the logic as DataFrame transformations, and ``duckdb_sql`` provides the equivalent SQL
queries that the tests use as a reference.
"""
