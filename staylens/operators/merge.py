"""Tables that keep the latest row of each key, written by appending.

A batch adds its own rows to the table's Parquet folder and never touches what
is stored; reading picks the latest row of each key. The pick gives the same
result however often and in whatever order rows arrive, so a batch that is
written again after a failure, or read again under a new checkpoint, changes
nothing. ``compact`` writes a copy with one row per key now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staylens.operators.bookings import latest_versions
from staylens.schemas import BOOKINGS


def _stored(spark: SparkSession, table: str, schema) -> DataFrame:
    """All rows of the table; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_batch(table: str, batch: DataFrame, columns: list[str] | None = None) -> None:
    """Add the latest version of each booking in ``batch`` to the table."""
    latest_versions(batch.select(*(columns or batch.columns))).write.mode("append").parquet(table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every booking merged so far."""
    return latest_versions(_stored(spark, table, BOOKINGS))


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the current bookings of ``table`` to the new folder ``target``, one row per id.

    Later batches go to ``target``; the old folder stays as it is.
    """
    current_table(spark, table).write.mode("errorifexists").parquet(target)


def merge_stream_batch(table: str, columns: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each micro-batch into ``table``."""
    return lambda batch, _: merge_batch(table, batch, columns)
