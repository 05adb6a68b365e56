"""Runnable jobs: each function takes (spark, data_dir) and returns a DataFrame.

A job reads the landed tables of ``data_dir`` and composes operators. Where
a job's result can be stated in SQL, a DuckDB reference query sits beside it
as a ``*_SQL`` constant over the same tables; the tests compare the two.
"""
