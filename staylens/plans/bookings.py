"""Jobs over the booking feed alone (plus the hotel list for places).

Most work on current bookings: per id, the latest version. Only the columns a
job needs are carried through the version shuffle; the long free-text column
never is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import (
    legacy_epoch_seconds,
    month_blind_date,
    month_start,
    parse_iso_date,
    utc_date,
)
from staylens.functions.stays import is_valid_stay, register_classifier
from staylens.functions.text import country_code, normalize_place
from staylens.operators.bookings import latest_versions, with_stay
from staylens.operators.joins import join_dimension
from staylens.plans.sqltext import CURRENT_CTE, MEASURED_CTE
from staylens.sources import Tables


def current_stays(bookings: DataFrame, *extra: str) -> DataFrame:
    """Current bookings, measured: id, date_time, hotel_id, dates, diff_days,
    stay_type and any ``extra`` booking columns."""
    cols = ["id", "date_time", "hotel_id", "srch_ci", "srch_co", *extra]
    return with_stay(latest_versions(bookings.select(*cols)))


def _current(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return current_stays(Tables(data_dir).bookings(spark), *extra)


def _valid():
    return is_valid_stay("diff_days")


def _hotel():
    return F.col("hotel_id").isNotNull()


# ---------------------------------------------------------------------------
# Row-level views of the feed

def booking_stay_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking row with parsed dates, nights and class; no weather join."""
    b = Tables(data_dir).bookings(spark).select("id", "date_time", "hotel_id", "srch_ci", "srch_co")
    return with_stay(b)


BOOKING_CLASSES_SQL = f"""
WITH {MEASURED_CTE}
SELECT id, date_time, hotel_id, srch_ci, srch_co, diff_days, stay_type FROM classified
"""


def month_blind_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy month-as-minutes reading of each booking's dates.

    ``ci_epoch_seconds`` is the legacy check-in instant ``Y-01-D 00:M:00`` UTC;
    the dates are those instants' days (January, same day and year).
    """
    b = Tables(data_dir).bookings(spark)
    ci = parse_iso_date("srch_ci")
    co = parse_iso_date("srch_co")
    blind_ci = month_blind_date(ci)
    blind_co = month_blind_date(co)
    return b.select(
        "id", "date_time",
        legacy_epoch_seconds(ci).alias("ci_epoch_seconds"),
        blind_ci.alias("srch_ci"),
        blind_co.alias("srch_co"),
        F.datediff(blind_co, blind_ci).alias("diff_days"),
    )


LEGACY_DATES_SQL = f"""
WITH {MEASURED_CTE},
blind AS (
  SELECT id, date_time, srch_ci AS ci, srch_co AS co,
         make_date(year(srch_ci), 1, day(srch_ci)) AS bci,
         make_date(year(srch_co), 1, day(srch_co)) AS bco
  FROM parsed
)
SELECT id, date_time,
       CAST(epoch(CAST(bci AS TIMESTAMP)) AS BIGINT) + 60 * month(ci) AS ci_epoch_seconds,
       bci AS srch_ci, bco AS srch_co, CAST(date_diff('day', bci, bco) AS INTEGER) AS diff_days
FROM blind
"""


def dedupe_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact repeated rows; every distinct version of a booking stays.

    Copies are combined inside each task before the shuffle, so a row
    repeated many times costs one shuffled row per task.
    """
    return Tables(data_dir).bookings(spark).distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM bookings"


def latest_booking_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id, the whole row of its latest version."""
    return latest_versions(Tables(data_dir).bookings(spark))


LATEST_VERSIONS_SQL = """
SELECT * FROM bookings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1
"""


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several versions: count, first and last seen, and check-out moves."""
    versions = (Tables(data_dir).bookings(spark)
                .select("id", "date_time", "srch_co").distinct())
    first = F.min(F.struct("date_time", "srch_co"))
    last = F.max(F.struct("date_time", "srch_co"))
    return (versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        first.alias("_first"), last.alias("_last"))
        .where(F.col("versions") >= 2)
        .select("id", "versions",
                F.col("_first.date_time").alias("first_seen"),
                F.col("_last.date_time").alias("last_seen"),
                F.col("_first.srch_co").alias("first_srch_co"),
                F.col("_last.srch_co").alias("last_srch_co")))


VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, date_time, srch_co FROM bookings)
SELECT id, count(*) AS versions, min(date_time) AS first_seen, max(date_time) AS last_seen,
       arg_min([srch_co], date_time)[1] AS first_srch_co,
       arg_max([srch_co], date_time)[1] AS last_srch_co
FROM v GROUP BY id HAVING count(*) >= 2
"""


# ---------------------------------------------------------------------------
# Counts over current bookings

def stay_class_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings per check-in year directory and stay class."""
    return (_current(spark, data_dir, "ci_year").groupBy("ci_year", "stay_type")
            .agg(F.count(F.lit(1)).alias("bookings")))


CLASS_BY_YEAR_SQL = f"""
WITH {CURRENT_CTE}
SELECT ci_year, stay_type, count(*) AS bookings FROM current_bookings GROUP BY 1, 2
"""


def stay_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings per stay length in nights; null is one bucket."""
    return (_current(spark, data_dir).groupBy("diff_days")
            .agg(F.count(F.lit(1)).alias("bookings")))


LENGTH_HISTOGRAM_SQL = f"""
WITH {CURRENT_CTE}
SELECT diff_days, count(*) AS bookings FROM current_bookings GROUP BY 1
"""


def checkins_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per hotel and calendar month, and how many are valid stays."""
    cur = _current(spark, data_dir).where(_hotel() & F.col("srch_ci").isNotNull())
    return cur.groupBy("hotel_id", month_start("srch_ci").alias("month")).agg(
        F.count(F.lit(1)).alias("checkins"), F.count_if(_valid()).alias("valid_stays"))


CHECKINS_PER_MONTH_SQL = f"""
WITH {CURRENT_CTE}
SELECT hotel_id, CAST(date_trunc('month', srch_ci) AS DATE) AS month, count(*) AS checkins,
       count(*) FILTER (WHERE stay_type <> 'Erroneous_data') AS valid_stays
FROM current_bookings WHERE hotel_id IS NOT NULL AND srch_ci IS NOT NULL GROUP BY 1, 2
"""


def stay_type_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings per check-in month and stay class."""
    cur = _current(spark, data_dir).where(F.col("srch_ci").isNotNull())
    return (cur.groupBy(month_start("srch_ci").alias("month"), "stay_type")
            .agg(F.count(F.lit(1)).alias("bookings")))


MONTHLY_TREND_SQL = f"""
WITH {CURRENT_CTE}
SELECT CAST(date_trunc('month', srch_ci) AS DATE) AS month, stay_type, count(*) AS bookings
FROM current_bookings WHERE srch_ci IS NOT NULL GROUP BY 1, 2
"""


def hotel_nights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy: valid stays in house per hotel and night.

    Each stay adds +1 at check-in and -1 at check-out; the changes are summed
    per hotel and day (combined inside each task first), and a running sum per
    hotel over those few change days gives the occupancy, which is spread over
    the nights up to the next change. Work grows with bookings plus occupied
    nights, and no task sees more than one hotel's change days.
    """
    valid = _current(spark, data_dir).where(_hotel() & _valid())
    changes = valid.select("hotel_id", F.explode(F.array(
        F.struct(F.col("srch_ci").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("srch_co").alias("day"), F.lit(-1).alias("delta")))).alias("c"))
    per_day = (changes.groupBy("hotel_id", F.col("c.day").alias("day"))
               .agg(F.sum("c.delta").alias("delta")))
    w = Window.partitionBy("hotel_id").orderBy("day")
    running = per_day.select(
        "hotel_id", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("stays"),
        F.lead("day").over(w).alias("next_day"))
    return running.where(F.col("stays") > 0).select(
        "hotel_id",
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("night"),
        F.col("stays").cast("long").alias("stays"))


NIGHTS_PER_DAY_SQL = f"""
WITH {CURRENT_CTE},
valid AS (SELECT * FROM current_bookings WHERE hotel_id IS NOT NULL AND stay_type <> 'Erroneous_data'),
nights AS (
  SELECT hotel_id, CAST(unnest(generate_series(srch_ci, srch_co - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM valid
)
SELECT hotel_id, night, count(*) AS stays FROM nights GROUP BY 1, 2
"""


def top_hotels_by_stays(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` hotels with the most current bookings, ties to the smaller id.

    The top-n is taken per task and merged, so no task sorts all hotels.
    """
    cur = latest_versions(Tables(data_dir).bookings(spark).select("id", "date_time", "hotel_id"))
    counts = cur.where(_hotel()).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings"))
    order = [F.col("bookings").desc(), F.col("hotel_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "hotel_id", "bookings")


TOP_HOTELS_SQL = """
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1
),
c AS (SELECT hotel_id, count(*) AS bookings FROM cur WHERE hotel_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, hotel_id) AS INTEGER) AS rank, hotel_id, bookings
FROM c ORDER BY bookings DESC, hotel_id LIMIT 10
"""


def avg_stay_length_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest valid stay per hotel over current bookings."""
    cur = _current(spark, data_dir).where(_hotel() & _valid())
    return cur.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("diff_days").alias("avg_nights"),
        F.max("diff_days").alias("max_nights"))


AVG_STAY_SQL = f"""
WITH {CURRENT_CTE}
SELECT hotel_id, count(*) AS stays, avg(diff_days) AS avg_nights, max(diff_days) AS max_nights
FROM current_bookings WHERE hotel_id IS NOT NULL AND stay_type <> 'Erroneous_data' GROUP BY 1
"""


def booking_lead_time_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from booking (UTC day) to check-in, per hotel; may be negative."""
    cur = _current(spark, data_dir).where(_hotel() & F.col("srch_ci").isNotNull())
    lead = F.datediff("srch_ci", utc_date("date_time"))
    return cur.withColumn("lead_days", lead).groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.avg("lead_days").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"), F.max("lead_days").alias("max_lead_days"))


LEAD_TIME_SQL = f"""
WITH {CURRENT_CTE},
l AS (
  SELECT hotel_id, CAST(date_diff('day', CAST(timezone('UTC', date_time) AS DATE), srch_ci) AS INTEGER) AS lead_days
  FROM current_bookings WHERE hotel_id IS NOT NULL AND srch_ci IS NOT NULL
)
SELECT hotel_id, count(*) AS bookings, avg(lead_days) AS avg_lead_days,
       min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days
FROM l GROUP BY 1
"""


def bookings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received and distinct booking ids per UTC day of booking time."""
    b = Tables(data_dir).bookings(spark).select("id", "date_time")
    return b.groupBy(utc_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("bookings"))


BOOKINGS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', date_time) AS DATE) AS day, count(*) AS rows, count(DISTINCT id) AS bookings
FROM bookings GROUP BY 1
"""


def hotel_erroneous_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, the share of current bookings whose dates make no valid stay."""
    cur = _current(spark, data_dir).where(_hotel())
    return (cur.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(~F.coalesce(_valid(), F.lit(False))).alias("erroneous"))
        .withColumn("rate", F.col("erroneous") / F.col("bookings")))


ERRONEOUS_RATE_SQL = f"""
WITH {CURRENT_CTE}
SELECT hotel_id, count(*) AS bookings,
       count(*) FILTER (WHERE stay_type = 'Erroneous_data') AS erroneous,
       count(*) FILTER (WHERE stay_type = 'Erroneous_data') / count(*) AS rate
FROM current_bookings WHERE hotel_id IS NOT NULL GROUP BY 1
"""


def hotel_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel, current bookings in the 2016 and 2017 year directories."""
    cur = latest_versions(Tables(data_dir).bookings(spark)
                          .select("id", "date_time", "hotel_id", "ci_year"))
    years = cur.where(_hotel() & F.col("ci_year").isin(2016, 2017))
    return (years.groupBy("hotel_id").agg(
        F.count_if(F.col("ci_year") == 2016).alias("bookings_2016"),
        F.count_if(F.col("ci_year") == 2017).alias("bookings_2017"))
        .withColumn("change", F.col("bookings_2017") - F.col("bookings_2016")))


YEAR_OVER_YEAR_SQL = """
WITH cur AS (
  SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1
)
SELECT hotel_id, count(*) FILTER (WHERE ci_year = 2016) AS bookings_2016,
       count(*) FILTER (WHERE ci_year = 2017) AS bookings_2017,
       count(*) FILTER (WHERE ci_year = 2017) - count(*) FILTER (WHERE ci_year = 2016) AS change
FROM cur WHERE hotel_id IS NOT NULL AND ci_year IN (2016, 2017) GROUP BY 1
"""


# ---------------------------------------------------------------------------
# With the hotel list

def stay_class_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bookings per hotel country and stay class.

    Bookings are first counted per (hotel, class); only that aggregate meets
    the hotel list.
    """
    t = Tables(data_dir)
    per_hotel = (_current(spark, data_dir).where(_hotel()).groupBy("hotel_id", "stay_type")
                 .agg(F.count(F.lit(1)).alias("n")))
    hotels = t.hotels(spark).select(F.col("id").alias("hotel_id"),
                                    country_code("country").alias("country"))
    return (join_dimension(per_hotel, hotels, "hotel_id")
            .groupBy("country", "stay_type").agg(F.sum("n").alias("bookings")))


CLASS_BY_COUNTRY_SQL = f"""
WITH {CURRENT_CTE}
SELECT upper(trim(h.country)) AS country, c.stay_type, count(*) AS bookings
FROM current_bookings c JOIN hotels h ON h.id = c.hotel_id GROUP BY 1, 2
"""


def stays_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current stays and nights per hotel city, names normalized.

    City names are trimmed, composed (NFC) and lower-cased on the hotel list,
    a small table, before the per-hotel booking aggregate meets it.
    """
    t = Tables(data_dir)
    per_hotel = (_current(spark, data_dir).where(_hotel() & _valid()).groupBy("hotel_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("diff_days").alias("d")))
    hotels = t.hotels(spark).select(F.col("id").alias("hotel_id"),
                                    country_code("country").alias("country"),
                                    normalize_place("city").alias("city"))
    return (join_dimension(per_hotel, hotels, "hotel_id")
            .groupBy("country", "city")
            .agg(F.sum("n").alias("stays"), F.sum("d").alias("nights")))


STAYS_BY_CITY_SQL = f"""
WITH {CURRENT_CTE}
SELECT upper(trim(h.country)) AS country, lower(nfc_normalize(trim(h.city))) AS city,
       count(*) AS stays, sum(c.diff_days) AS nights
FROM current_bookings c JOIN hotels h ON h.id = c.hotel_id
WHERE c.stay_type <> 'Erroneous_data' GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# SQL surface

_SQL_DATE = ("CASE WHEN length({c}) = 10 AND {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
             "THEN try_to_date({c}, 'yyyy-MM-dd') END")


def stay_classes_sql(spark: SparkSession, data_dir: str, function_name: str = "stay_class",
                     view_name: str = "booking_feed") -> DataFrame:
    """Label stays in SQL through a classifier registered under a given name.

    The booking table is named as a temporary view, stays are measured in a
    second view, and the registered function labels them.
    """
    register_classifier(spark, function_name)
    Tables(data_dir).bookings(spark).createOrReplaceTempView(view_name)
    spark.sql(
        f"SELECT id, hotel_id, datediff({_SQL_DATE.format(c='srch_co')}, "
        f"{_SQL_DATE.format(c='srch_ci')}) AS diff_days FROM {view_name}"
    ).createOrReplaceTempView(f"{view_name}_stays")
    return spark.sql(f"SELECT id, hotel_id, diff_days, {function_name}(diff_days) AS stay_type "
                     f"FROM {view_name}_stays")


SQL_CLASSES_SQL = f"""
WITH {MEASURED_CTE}
SELECT id, hotel_id, diff_days, stay_type FROM classified
"""
