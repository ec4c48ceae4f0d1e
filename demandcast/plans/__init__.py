"""Batch jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write output accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent
DuckDB SQL queries, which the tests use as a reference implementation.
"""
