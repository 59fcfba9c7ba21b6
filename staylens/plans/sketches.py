"""Approximate answers from mergeable sketches.

Each estimate is a partial aggregate: every task summarizes its own rows into
a small fixed-size sketch, and only sketches cross the network. A hotel that
holds a third of all rows therefore costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.stays import is_valid_stay
from staylens.operators.joins import join_dimension
from staylens.operators.weather import passing_counts_per_hotel
from staylens.plans.bookings import current_stays
from staylens.sources import Tables

# A sketch of 2**14 registers: exact for small hotels, and a standard error of
# 0.8% for large ones keeps every estimate well inside a 5% bound.
SKETCH_BITS = 14
# Quantile sketch accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_bookings_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct booking ids behind each hotel's enriched rows.

    A hotel's enriched rows carry exactly its bookings' ids when it has a
    passing reading, so the estimate runs over bookings of such hotels.
    """
    t = Tables(data_dir)
    hotels = passing_counts_per_hotel(t.weather(spark)).select("hotel_id")
    rows = join_dimension(t.bookings(spark).select("id", "hotel_id").where(F.col("hotel_id").isNotNull()),
                          hotels, "hotel_id", how="left_semi")
    return rows.groupBy("hotel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_BITS)).cast("double").alias("est_bookings"))


DISTINCT_BOOKINGS_SQL = """
SELECT b.hotel_id, CAST(count(DISTINCT b.id) AS DOUBLE) AS est_bookings
FROM bookings b WHERE b.hotel_id IN (SELECT _c0 FROM hotel_weather WHERE _c11 > 0 OR _c12 > 0)
GROUP BY 1
"""


def approx_stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile valid stay per hotel over current bookings."""
    cur = current_stays(Tables(data_dir).bookings(spark)).where(
        F.col("hotel_id").isNotNull() & is_valid_stay("diff_days"))
    q = F.percentile_approx("diff_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (cur.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("hotel_id", "stays", F.col("_q")[0].cast("int").alias("median_nights"),
                    F.col("_q")[1].cast("int").alias("p90_nights")))


def approx_heavy_hitter_hotels(spark: SparkSession, data_dir: str,
                               min_share: float = 0.01) -> DataFrame:
    """Hotels holding at least ``min_share`` of all booking rows.

    Counts per hotel are exact (a partial aggregate, cheap because it keeps
    one counter per hotel per task); the total joins as a scalar subquery, so
    nothing is brought to the driver. At most ``1 / min_share`` rows result.
    These are the keys to split off or salt before a shuffle on hotel id.
    """
    b = Tables(data_dir).bookings(spark).select("hotel_id")
    counts = b.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rows"))
    # Null hotel ids count in the total; it is summed from the per-hotel
    # counts, so the feed is scanned once and the subquery reuses the shuffle.
    total = counts.select(F.sum("rows")).scalar()
    return (counts.where(F.col("hotel_id").isNotNull())
            .select("hotel_id", (F.col("rows") / total).alias("share"))
            .where(F.col("share") >= min_share))


HEAVY_HITTERS_SQL = """
SELECT hotel_id, count(*) / (SELECT count(*) FROM bookings) AS share
FROM bookings WHERE hotel_id IS NOT NULL GROUP BY 1
HAVING count(*) / (SELECT count(*) FROM bookings) >= 0.01
"""
