"""Reader for the hotel list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.schemas import HOTELS


def read_hotels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOTELS).parquet(path)
