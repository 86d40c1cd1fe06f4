"""Spark jobs, organised as one package per domain.

In each package, ``jobs`` contains the entry points. They take ``(spark, data_dir)`` and return the result;
those that write tables also take ``output_dir``. ``sql`` defines the same results in DuckDB SQL, as an
independent reference implementation for the tests. The other modules contain the transformations,
which operate on DataFrames and are independent of storage paths.
"""
