"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The input tables are listed in `clickloom.sources.tables`. Queries that can be expressed in SQL have an
adjacent constant with a DuckDB reference query, not tuned for scale; the tests compare the two.
"""
