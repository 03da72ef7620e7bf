"""Predefined queries and jobs over a directory of input tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables
also accept an ``output_root``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``<NAME>_SQL`` constant next to a function is a minimal reference implementation in DuckDB SQL;
the tests compare their results.
"""
