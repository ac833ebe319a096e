"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)``.

The dataset is never modified. Queries that run a job use a working copy in shared scratch
space and return the job's output, read back from there.

Most queries have a matching ``*_SQL`` constant: a simple DuckDB reference implementation that is
not designed to scale. It documents the query, and the tests compare the two results.
"""
