"""Jobs over the feeds in their landing layout.

Bookings land as Parquet under one ``ci_year=YYYY`` directory per check-in
year; hotel weather lands as headerless comma-separated text. These jobs take
those folders as arguments.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.merge import current_table, merge_batch
from staylens.schemas import BOOKING_COLUMNS
from staylens.sources import (
    name_weather_columns,
    read_booking_years,
    read_weather_csv,
    read_year_feeds,
)


def bookings_for_years(spark: SparkSession, bookings_root: str,
                       years: Iterable[int] = (2016,)) -> DataFrame:
    """Every booking row of the chosen year directories, with ``ci_year``.

    Only those directories are listed and read (a partition filter).
    """
    return read_booking_years(spark, bookings_root, years).select(*BOOKING_COLUMNS)


def union_year_feeds(spark: SparkSession, feed_paths: Sequence[str]) -> DataFrame:
    """Combine per-year feeds matched by column name, keeping duplicates."""
    return read_year_feeds(spark, feed_paths, by_name=True).select(*BOOKING_COLUMNS)


def read_weather_feed(spark: SparkSession, csv_path: str) -> DataFrame:
    """The headerless weather feed read with declared types, used columns named."""
    return name_weather_columns(read_weather_csv(spark, csv_path))


def upsert_current_bookings(spark: SparkSession, table: str,
                            batches: Iterable[DataFrame]) -> DataFrame:
    """Merge batches of booking rows into the current-bookings table at ``table``.

    A run stopped part way can start again with all batches: merging one twice
    changes nothing. Returns the table after the last batch.
    """
    for rows in batches:
        merge_batch(table, rows, BOOKING_COLUMNS)
    return current_table(spark, table)


# Statements of the expected results, over the bookings table the feeds were laid out from.
YEAR_2016_BOOKINGS_SQL = "SELECT * FROM bookings WHERE ci_year IN (2016)"
ALL_FEED_ROWS_SQL = "SELECT * FROM bookings"
