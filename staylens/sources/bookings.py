"""Readers for the booking feed, as a table and as a file stream."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.schemas import BOOKING_COLUMNS, BOOKINGS


def read_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Read booking Parquet with the declared schema (no footer inference)."""
    return spark.read.schema(BOOKINGS).parquet(path)


def read_booking_years(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Read only the chosen ``ci_year=YYYY`` directories below ``root``.

    The year filter is on the partition column, so Spark lists and scans only
    the chosen directories (it appears as ``PartitionFilters`` in the plan).
    An empty list reads nothing.
    """
    years = sorted({int(y) for y in years})
    df = spark.read.schema(BOOKINGS).parquet(root)
    if not years:
        return df.where(F.lit(False))
    return df.where(F.col("ci_year").isin(years))


_YEAR_DIR = re.compile(r"^(.*)/ci_year=(\d+)/?$")


def read_year_feeds(spark: SparkSession, paths: Sequence[str], base_path: str | None = None,
                    by_name: bool = True, schema: T.StructType | None = BOOKINGS) -> DataFrame:
    """Combine per-year feeds into one bookings relation, keeping duplicates.

    Each feed is read with the declared schema (``schema=None`` takes the
    files' own). A path that is a ``ci_year=YYYY`` directory keeps the year
    as a column, read from the directory name; ``base_path`` sets the root
    for other layouts. Columns are matched by name, so feeds that list them
    in another order cannot mix values across columns; ``by_name=False``
    restores the old positional union.
    """
    frames = []
    for path in paths:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        match = _YEAR_DIR.match(path)
        root = base_path or (match.group(1) if match else None)
        if root:
            reader = reader.option("basePath", root)
        frames.append(reader.parquet(path))
    return union_feeds(frames, by_name=by_name)


def union_feeds(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """``UNION ALL`` over any number of feeds, by column name by default."""
    if not frames:
        raise ValueError("no feeds to combine")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame) if by_name else out.union(frame)
    cols = [c for c in BOOKING_COLUMNS if c in out.columns]
    return out.select(*cols, *[c for c in out.columns if c not in cols])


def stream_bookings(spark: SparkSession, folder: str | Sequence[str], glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream booking Parquet files as they arrive in ``folder``.

    The schema is declared, so the stream neither infers from the first files
    nor fails on an empty folder. ``glob`` restricts which file names count.
    Several folders make one stream; one named ``ci_year=YYYY`` gives its rows
    that year. A checkpoint expects the same folders in the same order.
    """
    if not isinstance(folder, str):
        return union_feeds([stream_bookings(spark, one, glob, max_files_per_trigger) for one in folder])
    reader = spark.readStream.schema(BOOKINGS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if match := _YEAR_DIR.match(folder):
        # The year stands in the folder's name only.
        stored = T.StructType([f for f in BOOKINGS if f.name != "ci_year"])
        return reader.schema(stored).parquet(folder).withColumn("ci_year", F.lit(int(match.group(2))))
    return reader.parquet(folder)


def stream_schema_from_files(spark: SparkSession, folder: str, fmt: str = "parquet"):
    """A stream schema taken from the files already present in a folder.

    A batch read infers it once; passing it to ``readStream.schema`` avoids
    turning on stream schema inference for the whole session.
    """
    return spark.read.format(fmt).option("inferSchema", "true").load(folder).schema
