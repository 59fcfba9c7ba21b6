"""Readers for the booking feed, the weather feed and the hotel list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.bookings import (
    read_booking_years,
    read_bookings,
    read_year_feeds,
    stream_bookings,
    stream_schema_from_files,
    union_feeds,
)
from staylens.sources.hotels import read_hotels
from staylens.sources.weather import (
    name_weather_columns,
    read_weather_csv,
    read_weather_table,
    stream_weather_csv,
    stream_weather_table,
)


@dataclass(frozen=True)
class Tables:
    """Paths of the three tables kept as Parquet files in one folder."""
    folder: str

    @property
    def bookings_path(self) -> str:
        return f"{self.folder}/bookings.parquet"

    @property
    def weather_path(self) -> str:
        return f"{self.folder}/hotel_weather.parquet"

    @property
    def hotels_path(self) -> str:
        return f"{self.folder}/hotels.parquet"

    def bookings(self, spark: SparkSession) -> DataFrame:
        return read_bookings(spark, self.bookings_path)

    def weather_feed(self, spark: SparkSession) -> DataFrame:
        """The weather table with its positional column names."""
        return read_weather_table(spark, self.weather_path)

    def weather(self, spark: SparkSession) -> DataFrame:
        """The weather table with the used columns named."""
        return name_weather_columns(self.weather_feed(spark))

    def hotels(self, spark: SparkSession) -> DataFrame:
        return read_hotels(spark, self.hotels_path)


__all__ = [
    "Tables", "name_weather_columns", "read_booking_years", "read_bookings",
    "read_hotels", "read_weather_csv", "read_weather_table", "read_year_feeds",
    "stream_bookings", "stream_schema_from_files", "stream_weather_csv",
    "stream_weather_table", "union_feeds",
]
