"""Batch jobs.

Every job is a function ``(spark, source)`` that returns its report as a DataFrame. ``source``
is a directory of Parquet tables or an ``Inputs``. Jobs that write data also take an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` that defines its jobs' expected results in plain DuckDB SQL.
"""
