"""Batch jobs, grouped by topic.

Each topic's ``queries`` module provides jobs that take ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per source. Jobs that write tables also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directories contain equivalent plain SQL queries for the tests.
"""
