"""File writers: the sorted report CSV and partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Each open Parquet file holds rows in memory until they fill a row group.
OPEN_FILES = 8
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_single_sorted_csv(report: DataFrame, output: str, order_by: Sequence[str],
                            sep: str = ";", header: bool = False) -> None:
    """Write a small report as one CSV file, rows in ``order_by`` order.

    Meant for aggregated reports (a few rows per hotel). All upstream work
    runs in parallel; only the final rows are gathered into a single task,
    sorted there, and written, so the one-file promise does not narrow the
    aggregation itself to one task the way ``coalesce(1)`` would. Fails if the
    output folder exists, so an earlier report is never overwritten.
    """
    (report.repartition(1).sortWithinPartitions(*order_by)
     .write.mode("errorifexists").option("sep", sep).option("header", header)
     .csv(output))


def write_parquet_by(df: DataFrame, output: str, partition_by: Sequence[str],
                     mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by columns, so readers can prune directories.

    No shuffle by the partition columns: with few distinct values (a year)
    that would put each year's rows into one task. Every task writes its own
    rows, one file per value it holds, and keeps the files of up to
    ``OPEN_FILES`` values open at once; only with more does it sort its rows.
    """
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, str(max(OPEN_FILES, int(before))))
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(output)
    finally:
        conf.set(_OPEN_FILES, before)
