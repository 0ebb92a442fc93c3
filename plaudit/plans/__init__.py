"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in SQL,
a DuckDB reference query is defined alongside it as its specification, and the tests compare the two.
"""
