"""End-to-end jobs over a folder of click tables.

Every job is a function ``(spark, folder) -> DataFrame``: it reads the tables
it needs from ``folder`` (``<folder>/<table>.parquet``), runs the operators and
returns the result without collecting it.  Where a job's result can be stated
in SQL, the module holds that statement as a ``*_SQL`` constant over views
named after the tables; the tests run it in DuckDB and compare.
"""
