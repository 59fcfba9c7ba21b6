"""Weather for hotels without readings, borrowed from the nearest hotel that has some."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import join_dimension
from staylens.operators.places import is_place, nearest_places
from staylens.schemas import WEATHER_FEED
from staylens.session import new_work_dir
from staylens.sources import Tables


def borrowed_readings(hotels: DataFrame, feed: DataFrame) -> DataFrame:
    """Every reading of the nearest hotel with readings, for each hotel without.

    ``feed`` has the positional columns of the weather feed, which the result
    keeps, along with ``hotel_id``, ``donor_id`` and ``distance_km``. Hotels
    whose coordinates are missing or out of range neither give nor take.
    """
    placed = hotels.where(is_place("latitude", "longitude")).select("id", "latitude", "longitude")
    read = feed.select(F.col("_c0").alias("id")).where("id is not null").distinct()
    nearest = nearest_places(placed.join(read, "id", "left_anti"), placed.join(read, "id", "left_semi"))
    lent = nearest.select(F.col("id").alias("hotel_id"), F.col("nearest_id").alias("donor_id"), "distance_km")
    return join_dimension(lent, feed.withColumn("donor_id", F.col("_c0")), "donor_id")


def write_completed_feed(hotels: DataFrame, feed: DataFrame, output: str) -> None:
    """Write the weather feed with the borrowed readings added, as Parquet in the feed's own layout.

    A borrowed reading carries the name, address and coordinates of the hotel it
    is for, and the cell, station, day and temperatures it was taken with. All
    given rows are kept as they are. ``output`` must not exist.
    """
    own = {"_c0": "id", "_c1": "name", "_c2": "country", "_c3": "city", "_c4": "address", "_c7": "latitude", "_c8": "longitude"}
    receivers = hotels.select(F.col("id").alias("hotel_id"), *[F.col(c).alias(f"own{p}") for p, c in own.items()])
    borrowed = borrowed_readings(hotels, feed).join(receivers, "hotel_id").select(
        *[F.col(f"own{c}" if c in own else c).alias(c) for c in WEATHER_FEED.fieldNames()])
    feed.unionByName(borrowed).write.mode("errorifexists").parquet(output)


def fill_hotel_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed feed and return what was borrowed, from whom and how far away."""
    t = Tables(data_dir)
    hotels, feed = t.hotels(spark), t.weather_feed(spark)
    write_completed_feed(hotels, feed, new_work_dir(spark, "completed-weather"))
    return borrowed_readings(hotels, feed).select(
        "hotel_id", "donor_id", "distance_km", F.col("_c13").alias("wthr_date"), F.col("_c11").alias("avg_tmpr_f"),
        F.col("_c12").alias("avg_tmpr_c"))


BORROWED_WEATHER_SQL = """
WITH placed AS (SELECT id, latitude, longitude FROM hotels
                WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT r.id AS hotel_id, d.id AS donor_id,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.latitude - r.latitude) / 2), 2) + cos(radians(r.latitude))
           * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - r.longitude) / 2), 2)))) AS distance_km
  FROM placed r, placed d
  WHERE r.id NOT IN (SELECT _c0 FROM hotel_weather WHERE _c0 IS NOT NULL) AND d.id IN (SELECT _c0 FROM hotel_weather)
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY round(distance_km, 6), donor_id) = 1)
SELECT n.hotel_id, n.donor_id, n.distance_km, w._c13 AS wthr_date, w._c11 AS avg_tmpr_f, w._c12 AS avg_tmpr_c
FROM nearest n JOIN hotel_weather w ON w._c0 = n.donor_id
"""
