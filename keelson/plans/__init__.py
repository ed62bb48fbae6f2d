"""The named jobs over the feed tables.

Each job is a function ``job(spark, base)`` that reads the tables it needs
from the folder ``base`` and returns a DataFrame. Jobs whose result can be
stated in SQL carry that statement as a module constant beside them; the
tests run it in DuckDB over the same Parquet files and compare.
"""
