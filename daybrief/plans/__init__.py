"""Job definitions. Each takes ``(spark, data_dir)`` and options, reads its input tables and returns a DataFrame.

A job with an ``output`` option writes to its own subdirectory of that path and returns the written data. The default
``output`` is a new directory under ``spark.checkpoint.dir``. A module's companion ``<module>_sql`` contains the
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
