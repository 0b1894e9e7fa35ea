"""The named jobs. Each is a function ``(spark, data_dir, **parameters) -> DataFrame`` that reads the
landed tables below ``data_dir`` and returns its result lazily (sink jobs write, then return what
they read back). Where a job's result can be stated in SQL, the SQL sits beside it as a constant
ending in ``_SQL``, written for DuckDB over the landed tables; the tests compare the two.
"""
