"""Batch jobs. Each public job is a function of ``(spark, data_dir)`` that reads
the tables kept in ``data_dir`` and returns its result as a DataFrame; the
DataFrame-level steps beside it take and return DataFrames."""
