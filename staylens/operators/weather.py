"""Weather readings: the temperature filter and per-hotel summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_VALUE_COLUMNS = ["lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]


def passes_temperature(f_col: str = "avg_tmpr_f", c_col: str = "avg_tmpr_c",
                       f_above: float = 0.0, c_above: float = 0.0) -> Column:
    """Either temperature strictly above its threshold.

    A null reading is not above anything, but the row still passes when the
    other reading is; with both unknown the test is null, which filters and
    conditional counts treat as failing. Left bare, the test is pushed down to
    the Parquet scan. Note that for consistent readings the Fahrenheit test
    alone decides (0 F is about -17.8 C), so freezing days pass.
    """
    return (F.col(f_col) > f_above) | (F.col(c_col) > c_above)


def passing_weather(weather: DataFrame, f_above: float = 0.0, c_above: float = 0.0) -> DataFrame:
    """Weather rows that pass the temperature filter, repeats kept."""
    return weather.where(passes_temperature(f_above=f_above, c_above=c_above))


def passing_counts_per_hotel(weather: DataFrame) -> DataFrame:
    """Per hotel id: ``passing`` = passing weather rows, repeats counted.

    Only hotels with at least one passing row appear. The result has one row
    per hotel, so it is small next to the booking feed.
    """
    return (passing_weather(weather).where(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id").agg(F.count(F.lit(1)).alias("passing")))


def weather_stats_per_hotel(weather: DataFrame) -> DataFrame:
    """Per non-null hotel id: all rows, passing rows, and the sums and counts of
    the passing rows' non-null temperatures (to average over a fan-out)."""
    passing = passes_temperature()
    return (weather.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        F.count_if(passing).alias("passing"),
        F.sum(F.when(passing, F.col("avg_tmpr_c"))).alias("sum_c"),
        F.count(F.when(passing, F.col("avg_tmpr_c"))).alias("n_c"),
        F.sum(F.when(passing, F.col("avg_tmpr_f"))).alias("sum_f"),
        F.count(F.when(passing, F.col("avg_tmpr_f"))).alias("n_f"),
    ))


def distinct_passing_readings(weather: DataFrame) -> DataFrame:
    """Distinct passing readings with a hotel id, for counting without repeats."""
    return (passing_weather(weather).where(F.col("hotel_id").isNotNull())
            .select("hotel_id", *WEATHER_VALUE_COLUMNS).distinct())
