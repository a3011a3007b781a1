"""Entry points that expose each job as a function of ``(spark, data_dir)`` over input tables.

Jobs that write use a new directory under ``spark.checkpoint.dir`` and return the data they read
back; the input tables are never modified. Where a result can be expressed in plain SQL, a ``*_SQL``
constant next to the function holds a simple DuckDB reference query, and the tests compare the two.
"""
