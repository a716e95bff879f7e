"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Each job module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
