"""Hotel stay analytics on Spark.

Bookings are joined to their hotels' weather readings, each stay is measured
and classified, and the results are counted per hotel and class, exported as
search documents, or kept current from arriving feeds. Every job is a plain
DataFrame plan: the same transforms serve batch jobs and Structured Streaming
queries.

Subpackages:

- ``functions``: column expressions (date parsing, stay length and class,
  document ids).
- ``sources``: readers for the booking feed, the weather feed and the hotel
  list, as tables and as file streams.
- ``operators``: reusable DataFrame steps (current versions, enrichment join,
  pre-aggregated counts, validation rules, merge into a table).
- ``sinks``: report CSV, bulk-index documents, partitioned Parquet.
- ``plans``: the batch jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
