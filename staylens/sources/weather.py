"""Readers for the hotel-weather feed.

The feed is headerless comma-separated text, so its columns are positional
(``_c0`` .. ``_c13``). It may also be kept as Parquet with the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.schemas import WEATHER_FEED

# Positional feed columns and the names the jobs use for them.
WEATHER_NAMES = {
    "_c0": "hotel_id",
    "_c7": "lat",
    "_c8": "lng",
    "_c11": "avg_tmpr_f",
    "_c12": "avg_tmpr_c",
    "_c13": "wthr_date",
}
_TYPES = {"hotel_id": "bigint", "lat": "double", "lng": "double",
          "avg_tmpr_f": "double", "avg_tmpr_c": "double", "wthr_date": "date"}


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless feed with declared types; no inference pass."""
    return spark.read.schema(WEATHER_FEED).csv(path, header=False)


def read_weather_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed kept as Parquet with its positional column names."""
    return spark.read.schema(WEATHER_FEED).parquet(path)


def name_weather_columns(feed: DataFrame) -> DataFrame:
    """Name the six used positional columns and drop the rest.

    Casting to the declared types guards against a feed whose types were
    inferred (for example a small id read as ``int``).
    """
    return feed.select(*[F.col(src).cast(_TYPES[dst]).alias(dst)
                         for src, dst in WEATHER_NAMES.items()])


def stream_weather_csv(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Stream headerless weather files as they arrive, with the declared schema."""
    reader = spark.readStream.schema(WEATHER_FEED).option("header", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(folder)


def stream_weather_table(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Stream weather Parquet files (positional names) as they arrive."""
    reader = spark.readStream.schema(WEATHER_FEED)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
