"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under the
shared checkpoint directory. A ``*_sql`` module next to a job module holds the equivalent DuckDB
reference queries, which the tests compare the job results against.
"""
