"""Data-quality and reconciliation jobs: what the enrichment drops and why,
which keys do not match, and control totals that tie the stages together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.enrich import enriched_counts, stays
from staylens.operators.joins import join_dimension
from staylens.operators.validation import (
    booking_rules,
    split_by_rules,
    weather_rules,
    write_validated,
)
from staylens.operators.weather import passes_temperature, weather_stats_per_hotel
from staylens.session import new_work_dir
from staylens.sources import Tables


def _hotel():
    return F.col("hotel_id").isNotNull()


# ---------------------------------------------------------------------------
# Validation with a quarantine

def validate_bookings_job(spark: SparkSession, bookings: DataFrame, output: str) -> DataFrame:
    """Check each distinct booking row; write clean and quarantined rows.

    Exact repeats are checked once. Writes ``output/status=clean`` and
    ``output/status=quarantine`` in one pass and returns the quarantine:
    ``id, date_time, reasons``.
    """
    validated = split_by_rules(bookings.distinct(), booking_rules())
    write_validated(validated, output)
    return (spark.read.schema(validated.schema).parquet(output).where(F.col("status") == "quarantine")
            .select("id", "date_time", "reasons"))


def validate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine booking rows that break a basic rule, with every reason."""
    return validate_bookings_job(spark, Tables(data_dir).bookings(spark),
                                 new_work_dir(spark, "validated-bookings"))


_BOOKING_REASONS = """
  list_filter([
    CASE WHEN hotel_id IS NULL THEN 'hotel_id_null' END,
    CASE WHEN srch_ci IS NULL THEN 'srch_ci_invalid' END,
    CASE WHEN srch_co IS NULL THEN 'srch_co_invalid' END,
    CASE WHEN diff_days <= 0 THEN 'stay_not_positive' END,
    CASE WHEN diff_days > 30 THEN 'stay_over_30' END,
    CASE WHEN year(srch_ci) <> ci_year THEN 'ci_year_mismatch' END], lambda x: x IS NOT NULL)"""

BOOKING_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM bookings),
p AS (
  SELECT id, date_time, hotel_id, ci_year,
         CASE WHEN regexp_full_match(srch_ci, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END AS srch_ci,
         CASE WHEN regexp_full_match(srch_co, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END AS srch_co
  FROM d
),
m AS (SELECT *, date_diff('day', srch_ci, srch_co) AS diff_days FROM p),
r AS (SELECT id, date_time, {_BOOKING_REASONS} AS reasons FROM m)
SELECT id, date_time, reasons FROM r WHERE len(reasons) > 0
"""


def validate_weather_job(spark: SparkSession, weather: DataFrame, output: str) -> DataFrame:
    """Check each distinct named weather reading; write clean and quarantined rows.

    Returns the quarantine: the six used columns and ``reasons``.
    """
    cols = ["hotel_id", "wthr_date", "avg_tmpr_f", "avg_tmpr_c", "lat", "lng"]
    validated = split_by_rules(weather.select(*cols).distinct(), weather_rules())
    write_validated(validated, output)
    return (spark.read.schema(validated.schema).parquet(output).where(F.col("status") == "quarantine")
            .select(*cols, "reasons"))


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine weather readings that break a basic rule, with every reason."""
    return validate_weather_job(spark, Tables(data_dir).weather(spark),
                                new_work_dir(spark, "validated-weather"))


WEATHER_QUARANTINE_SQL = """
WITH d AS (
  SELECT DISTINCT _c0 AS hotel_id, _c13 AS wthr_date, _c11 AS avg_tmpr_f, _c12 AS avg_tmpr_c,
         _c7 AS lat, _c8 AS lng
  FROM hotel_weather
),
r AS (
  SELECT *, list_filter([
    CASE WHEN hotel_id IS NULL THEN 'hotel_id_null' END,
    CASE WHEN wthr_date IS NULL THEN 'date_null' END,
    CASE WHEN avg_tmpr_f IS NULL AND avg_tmpr_c IS NULL THEN 'temperature_missing' END,
    CASE WHEN coalesce(avg_tmpr_f < -80 OR avg_tmpr_f > 140, false)
           OR coalesce(avg_tmpr_c < -60 OR avg_tmpr_c > 60, false) THEN 'temperature_out_of_range' END,
    CASE WHEN avg_tmpr_f BETWEEN -80 AND 140 AND avg_tmpr_c BETWEEN -60 AND 60
          AND abs(avg_tmpr_c - (avg_tmpr_f - 32) * 5 / 9) > 0.5 THEN 'units_disagree' END,
    CASE WHEN lat IS NULL OR lng IS NULL OR abs(lat) > 90 OR abs(lng) > 180
         THEN 'coordinates_invalid' END], lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT * FROM r WHERE len(reasons) > 0
"""


# ---------------------------------------------------------------------------
# What the enrichment drops

def unmatched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct booking rows the enrichment drops, each with its reason."""
    t = Tables(data_dir)
    rows = t.bookings(spark).select("id", "date_time", "hotel_id").distinct()
    stats = weather_stats_per_hotel(t.weather(spark)).select("hotel_id", "weather_rows", "passing")
    joined = join_dimension(rows, stats, "hotel_id", how="left")
    reason = (F.when(F.col("hotel_id").isNull(), F.lit("hotel_id_null"))
              .when(F.col("weather_rows").isNull(), F.lit("no_weather"))
              .when(F.col("passing") == 0, F.lit("no_passing_weather")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "date_time", "hotel_id", "reason"))


UNMATCHED_SQL = """
WITH rows AS (SELECT DISTINCT id, date_time, hotel_id FROM bookings),
w AS (
  SELECT _c0 AS hotel_id, count(*) AS weather_rows,
         count(*) FILTER (WHERE _c11 > 0 OR _c12 > 0) AS passing
  FROM hotel_weather WHERE _c0 IS NOT NULL GROUP BY 1
)
SELECT r.id, r.date_time, r.hotel_id,
       CASE WHEN r.hotel_id IS NULL THEN 'hotel_id_null'
            WHEN w.hotel_id IS NULL THEN 'no_weather' ELSE 'no_passing_weather' END AS reason
FROM rows r LEFT JOIN w ON w.hotel_id = r.hotel_id
WHERE r.hotel_id IS NULL OR w.hotel_id IS NULL OR w.passing = 0
"""


def unknown_hotel_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked hotel ids missing from the hotel list, with their volume."""
    t = Tables(data_dir)
    hotels = t.hotels(spark).select(F.col("id").alias("hotel_id"))
    unknown = join_dimension(t.bookings(spark).select("id", "hotel_id").where(_hotel()),
                             hotels, "hotel_id", how="left_anti")
    return unknown.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("bookings"))


UNKNOWN_HOTELS_SQL = """
SELECT hotel_id, count(*) AS rows, count(DISTINCT id) AS bookings FROM bookings
WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT id FROM hotels WHERE id IS NOT NULL)
GROUP BY 1
"""


def hotels_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed hotels with no weather reading, and the bookings they lose."""
    t = Tables(data_dir)
    with_weather = (t.weather(spark).where(_hotel()).select("hotel_id").distinct())
    missing = (t.hotels(spark).select(F.col("id").alias("hotel_id"), "name")
               .join(with_weather, "hotel_id", "left_anti"))
    lost = (join_dimension(t.bookings(spark).select("id", "hotel_id").where(_hotel()),
                           missing.select("hotel_id"), "hotel_id", how="left_semi")
            .groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("id").alias("bookings")))
    return (missing.join(lost, "hotel_id", "left")
            .select("hotel_id", "name",
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings")))


HOTELS_WITHOUT_WEATHER_SQL = """
WITH missing AS (
  SELECT id AS hotel_id, name FROM hotels
  WHERE id NOT IN (SELECT _c0 FROM hotel_weather WHERE _c0 IS NOT NULL)
),
lost AS (SELECT hotel_id, count(*) AS rows, count(DISTINCT id) AS bookings FROM bookings GROUP BY 1)
SELECT m.hotel_id, m.name, coalesce(l.rows, 0) AS rows, coalesce(l.bookings, 0) AS bookings
FROM missing m LEFT JOIN lost l ON l.hotel_id = m.hotel_id
"""


def weather_hotels_without_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotels with weather readings but not a single booking."""
    t = Tables(data_dir)
    per_hotel = (t.weather(spark).where(_hotel()).groupBy("hotel_id")
                 .agg(F.count(F.lit(1)).alias("weather_rows")))
    booked = t.bookings(spark).select("hotel_id").where(_hotel()).distinct()
    return per_hotel.join(booked, "hotel_id", "left_anti")


WEATHER_WITHOUT_BOOKINGS_SQL = """
SELECT _c0 AS hotel_id, count(*) AS weather_rows FROM hotel_weather
WHERE _c0 IS NOT NULL AND _c0 NOT IN (SELECT hotel_id FROM bookings WHERE hotel_id IS NOT NULL)
GROUP BY 1
"""


def booking_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct booking row, its hotel's weather rows and passing rows."""
    t = Tables(data_dir)
    rows = t.bookings(spark).select("id", "date_time", "hotel_id").where(_hotel()).distinct()
    stats = weather_stats_per_hotel(t.weather(spark)).select("hotel_id", "weather_rows", "passing")
    joined = join_dimension(rows, stats, "hotel_id", how="left")
    return joined.select("id", "date_time", "hotel_id",
                         F.coalesce("weather_rows", F.lit(0)).alias("weather_rows"),
                         F.coalesce("passing", F.lit(0)).alias("passing_rows"))


FANOUT_SQL = """
WITH rows AS (SELECT DISTINCT id, date_time, hotel_id FROM bookings WHERE hotel_id IS NOT NULL),
w AS (
  SELECT _c0 AS hotel_id, count(*) AS weather_rows,
         count(*) FILTER (WHERE _c11 > 0 OR _c12 > 0) AS passing
  FROM hotel_weather WHERE _c0 IS NOT NULL GROUP BY 1
)
SELECT r.id, r.date_time, r.hotel_id, coalesce(w.weather_rows, 0) AS weather_rows,
       coalesce(w.passing, 0) AS passing_rows
FROM rows r LEFT JOIN w ON w.hotel_id = r.hotel_id
"""


def enrichment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of control totals tying input, join, filter and report together.

    Joined and enriched rows come from per-hotel booking counts times per-hotel
    weather counts, so the fan-out is counted, never built. The weather totals
    and the report total join the booking totals as scalar subqueries.
    """
    t = Tables(data_dir)
    weather = t.weather(spark)
    per_hotel = t.bookings(spark).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n"))
    stats = weather_stats_per_hotel(weather).select("hotel_id", "weather_rows", "passing")
    joined = per_hotel.join(stats, "hotel_id", "left")
    weather_rows = weather.select(F.count(F.lit(1))).scalar()
    passing_rows = weather.select(F.count_if(passes_temperature())).scalar()
    report_total = (enriched_counts(stays(t.bookings(spark)), weather)
                    .select(F.coalesce(F.sum("count"), F.lit(0))).scalar())
    return joined.agg(
        F.sum("n").alias("booking_rows"),
        F.coalesce(F.sum(F.when(_hotel(), F.col("n"))), F.lit(0)).alias("bookings_with_hotel"),
        F.coalesce(F.sum(F.col("n") * F.col("weather_rows")), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("passing")), F.lit(0)).alias("enriched_rows"),
    ).select(
        F.coalesce("booking_rows", F.lit(0)).alias("booking_rows"),
        "bookings_with_hotel",
        weather_rows.alias("weather_rows"),
        passing_rows.alias("passing_weather_rows"),
        "joined_rows", "enriched_rows",
        report_total.cast("long").alias("report_total"),
    )


RECONCILIATION_SQL = """
SELECT
  (SELECT count(*) FROM bookings) AS booking_rows,
  (SELECT count(*) FROM bookings WHERE hotel_id IS NOT NULL) AS bookings_with_hotel,
  (SELECT count(*) FROM hotel_weather) AS weather_rows,
  (SELECT count(*) FROM hotel_weather WHERE _c11 > 0 OR _c12 > 0) AS passing_weather_rows,
  (SELECT count(*) FROM bookings b JOIN hotel_weather w ON w._c0 = b.hotel_id) AS joined_rows,
  (SELECT count(*) FROM bookings b JOIN hotel_weather w ON w._c0 = b.hotel_id
   WHERE w._c11 > 0 OR w._c12 > 0) AS enriched_rows,
  (SELECT count(*) FROM bookings b JOIN hotel_weather w ON w._c0 = b.hotel_id
   WHERE w._c11 > 0 OR w._c12 > 0) AS report_total
"""


# ---------------------------------------------------------------------------
# Weather feed checks

def weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel days with more than one different reading (°F, °C), nulls equal."""
    w = Tables(data_dir).weather(spark).where(_hotel())
    per_reading = (w.groupBy("hotel_id", "wthr_date", "avg_tmpr_f", "avg_tmpr_c")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_reading.groupBy("hotel_id", "wthr_date")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("n").alias("rows"))
            .where(F.col("readings") >= 2))


WEATHER_CONFLICTS_SQL = """
WITH r AS (
  SELECT _c0, _c13, _c11, _c12, count(*) AS n FROM hotel_weather WHERE _c0 IS NOT NULL
  GROUP BY _c0, _c13, _c11, _c12
)
SELECT _c0 AS hotel_id, _c13 AS wthr_date, count(*) AS readings, sum(n) AS rows
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""


def weather_summary_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: readings, distinct days, passing readings and °C range.

    The Celsius figures use plausible values only (-60 to 60), which keeps
    sensor-fault readings out.
    """
    w = Tables(data_dir).weather(spark).where(_hotel())
    plausible_c = F.when(F.col("avg_tmpr_c").between(-60, 60), F.col("avg_tmpr_c"))
    return w.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("wthr_date").alias("days"),
        F.count_if(passes_temperature()).alias("passing_rows"),
        F.avg(plausible_c).alias("avg_tmpr_c"),
        F.min(plausible_c).alias("min_tmpr_c"),
        F.max(plausible_c).alias("max_tmpr_c"))


WEATHER_SUMMARY_SQL = """
SELECT _c0 AS hotel_id, count(*) AS rows, count(DISTINCT _c13) AS days,
       count(*) FILTER (WHERE _c11 > 0 OR _c12 > 0) AS passing_rows,
       avg(_c12) FILTER (WHERE _c12 BETWEEN -60 AND 60) AS avg_tmpr_c,
       min(_c12) FILTER (WHERE _c12 BETWEEN -60 AND 60) AS min_tmpr_c,
       max(_c12) FILTER (WHERE _c12 BETWEEN -60 AND 60) AS max_tmpr_c
FROM hotel_weather WHERE _c0 IS NOT NULL GROUP BY 1
"""
