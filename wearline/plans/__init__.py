"""End-to-end jobs that read an input directory and return a result.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables, models or
reports also take an ``output_dir``, which defaults to a new directory in the shared scratch space.

Each job module has a matching ``*_sql`` module with reference queries in plain DuckDB SQL. The
tests check that both produce the same results.
"""
