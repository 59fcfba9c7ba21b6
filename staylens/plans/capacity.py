"""Reports that help to plan: room occupancy, the pace of bookings, and how late their feed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_start, utc_date
from staylens.functions.stays import is_valid_stay
from staylens.functions.text import normalize_place
from staylens.operators.bookings import with_stay
from staylens.operators.enrich import COUNT_SPLITS
from staylens.operators.joins import DEFAULT_HOT_SHARE
from staylens.operators.weather import passing_counts_per_hotel
from staylens.plans.bookings import hotel_nights_per_day
from staylens.plans.sqltext import MEASURED_CTE
from staylens.sources import Tables


def hotel_occupancy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays in house per hotel and night against the rooms the hotel has on that night.

    A room count holds from its day until the hotel's next one. Without a count
    the rate is null; overbooked hotels exceed 1.
    """
    return _with_rooms(spark, data_dir, hotel_nights_per_day(spark, data_dir), "left").select(
        "hotel_id", "night", "stays", "rooms", F.when(F.col("rooms") > 0, F.col("stays") / F.col("rooms")).alias("occupancy"))


def _room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room count of a hotel with ``until``, the day of its next one."""
    counts = spark.read.parquet(f"{data_dir}/hotel_rooms.parquet").select("hotel_id", "valid_from", "rooms").distinct()
    return counts.withColumn("until", F.lead("valid_from").over(Window.partitionBy("hotel_id").orderBy("valid_from")))


def _with_rooms(spark: SparkSession, data_dir: str, nights: DataFrame, how: str) -> DataFrame:
    """``nights`` with the room count of the hotel that is in force on the night."""
    spans = _room_counts(spark, data_dir).withColumnRenamed("hotel_id", "_hotel")
    in_force = ((F.col("hotel_id") == F.col("_hotel")) & (F.col("night") >= F.col("valid_from"))
                & (F.col("until").isNull() | (F.col("night") < F.col("until"))))
    return nights.join(spans, in_force, how).drop("_hotel", "valid_from", "until")


def booking_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many booking rows arrive each number of hours behind the newest event seen before.

    ``dropped_rows`` and ``lost_versions`` tell what a watermark delay of that
    many hours could drop. Windows run over files and hours alone, whose number
    grows with the time covered, not with the rows.
    """
    arrivals = spark.read.parquet(f"{data_dir}/booking_arrivals.parquet").where("received_at is not null")
    before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = arrivals.groupBy("received_at").agg(F.max("date_time").alias("_newest")).withColumn(
        "seen", F.max("_newest").over(before)).drop("_newest")
    lag = F.unix_micros("seen") - F.unix_micros("date_time")
    late = arrivals.join(newest, "received_at").select("id", "date_time", F.coalesce(
        F.greatest(F.ceil(lag / F.lit(3_600_000_000)), F.lit(0)), F.lit(0)).cast("long").alias("hours_late"))
    versions = late.groupBy("id", "date_time").agg(F.min("hours_late").alias("hours_late"))
    # A version is lost once the last of its rows is; its rows are counted by their own lateness.
    hours = (late.groupBy("hours_late").agg(F.count("*").alias("rows"))
             .join(versions.groupBy("hours_late").agg(F.count("*").alias("versions")), "hours_late", "left"))
    later = Window.orderBy("hours_late").rowsBetween(1, Window.unboundedFollowing)
    return hours.select("hours_late", "rows", F.coalesce(F.sum("rows").over(later), F.lit(0)).alias("dropped_rows"),
                        F.coalesce(F.sum("versions").over(later), F.lit(0)).alias("lost_versions"))


def _valid_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a booking that makes a valid stay, with the time it was ``replaced``, if it was."""
    versions = Tables(data_dir).bookings(spark).select("id", "date_time", "hotel_id", "srch_ci", "srch_co")
    # Rows with equal id and time are copies. Partitioned by id, they are dropped without another shuffle.
    known = with_stay(versions.repartition("id").dropDuplicates(["id", "date_time"])).withColumn(
        "replaced", F.lead("date_time").over(Window.partitionBy("id").orderBy("date_time")))
    return known.where(F.col("hotel_id").isNotNull() & is_valid_stay("diff_days"))


def hotel_booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays and nights on the books for each hotel and stay month, at every month start up to it.

    At a snapshot, the first instant of a month, a booking stands as its latest
    version from before then. So a version counts from the month start after it
    until the one after its successor. Each version adds to the books where its
    span begins and takes away where it ends; those changes are summed per month
    first, and only the few months of a hotel's books are filled in between. A
    stay is never joined to the months it is on the books.
    """
    def next_month(day: Column) -> Column:
        return F.add_months(month_start(day), 1)

    def month_after(instant: str) -> Column:
        """The first month start later than an instant, or at most a microsecond before the next."""
        return next_month(utc_date(instant))

    stay_month = month_start("srch_ci")
    # A version that is replaced at the very start of a month still stands at that snapshot.
    until = F.least(next_month(stay_month), month_after("replaced"))
    spans = _valid_versions(spark, data_dir).select(
        "hotel_id", stay_month.alias("stay_month"), "diff_days", month_after("date_time").alias("since"),
        until.alias("until")).where(F.col("since") < F.col("until"))
    changes = spans.select("hotel_id", "stay_month", F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("stays"), F.col("diff_days").alias("nights")),
        F.struct(F.col("until").alias("month"), F.lit(-1).alias("stays"), (-F.col("diff_days")).alias("nights")))).alias("c"))
    per_month = changes.groupBy("hotel_id", "stay_month", "c.month").agg(
        F.sum("c.stays").alias("stays"), F.sum("c.nights").alias("nights"))
    ordered = Window.partitionBy("hotel_id", "stay_month").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    books = per_month.select("hotel_id", "stay_month", "month", F.lead("month").over(ordered).alias("next"),
                             F.sum("stays").over(so_far).alias("stays"), F.sum("nights").over(so_far).alias("nights"))
    return books.where("stays > 0").select(
        "hotel_id", "stay_month",
        F.explode(F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))).alias("snapshot"),
        "stays", "nights")


def hotel_skew_plan(spark: SparkSession, data_dir: str, min_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """The hotels that hold at least ``min_share`` of all booking rows, with their load in the enrichment.

    ``joined_rows`` are the enriched rows a hotel makes. ``splits`` tells for each
    step of the stay report that gathers rows by hotel how it would split this
    one; the enrichment itself splits hot hotels in ``operators.joins``.
    """
    t = Tables(data_dir)
    counts = t.bookings(spark).groupBy("hotel_id").agg(F.count("*").alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    hot = counts.where(F.col("hotel_id").isNotNull() & (F.col("rows") >= total * F.lit(min_share)))
    weather_rows = F.coalesce("passing", F.lit(0).cast("long"))
    return hot.join(passing_counts_per_hotel(t.weather(spark)), "hotel_id", "left").select(
        "hotel_id", "rows", (F.col("rows") / total).alias("share"), weather_rows.alias("weather_rows"),
        (F.col("rows") * weather_rows).alias("joined_rows"), F.array(*map(F.lit, COUNT_SPLITS)).alias("splits"))


# Without the splits, which are this library's own.
HOT_HOTELS_SQL = """
WITH counts AS (SELECT hotel_id, count(*) AS rows FROM bookings GROUP BY 1),
passing AS (SELECT _c0, count(*) AS n FROM hotel_weather WHERE _c11 > 0 OR _c12 > 0 GROUP BY 1)
SELECT hotel_id, rows, rows / (SELECT count(*) FROM bookings) AS share, coalesce(n, 0) AS weather_rows,
       rows * coalesce(n, 0) AS joined_rows
FROM counts LEFT JOIN passing ON _c0 = hotel_id
WHERE hotel_id IS NOT NULL AND rows * 100 >= (SELECT count(*) FROM bookings)
"""

BOOKING_PACE_SQL = f"""
WITH {MEASURED_CTE},
snapshots AS (SELECT unnest(generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2018-12-01', INTERVAL 1 MONTH)) AS s),
standing AS (
  SELECT s, * FROM snapshots JOIN classified ON date_time < s AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY s, id ORDER BY date_time DESC) = 1
)
SELECT hotel_id, CAST(date_trunc('month', srch_ci) AS DATE) AS stay_month, CAST(s AS DATE) AS snapshot,
       count(*) AS stays, CAST(sum(diff_days) AS BIGINT) AS nights
FROM standing
WHERE hotel_id IS NOT NULL AND diff_days BETWEEN 1 AND 30 AND s <= date_trunc('month', srch_ci)
GROUP BY 1, 2, 3
"""


def hotel_sell_out_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hotel night first had as many stays as rooms, and how many it has in the end.

    A version of a booking takes a room on its nights when it is made and gives it
    back when the next one replaces it. The changes of one instant are summed
    first, so they take effect together. Nights without rooms are left out.

    Versions are dealt by hotel and night before they become two changes each, so
    each night of a version is shuffled once and all steps after it stay in place.
    """
    nights = _valid_versions(spark, data_dir).select(
        "hotel_id", F.explode(F.sequence("srch_ci", F.date_sub("srch_co", 1))).alias("night"), "date_time", "replaced"
    ).repartition("hotel_id", "night")
    changes = nights.select("hotel_id", "night", F.explode(F.array(
        F.struct(F.col("date_time").alias("at"), F.lit(1).alias("stays")),
        F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("stays")))).alias("c")).where("c.at is not null")
    per_instant = changes.groupBy("hotel_id", "night", "c.at").agg(F.sum("c.stays").alias("change"))
    taken = F.sum("change").over(Window.partitionBy("hotel_id", "night").orderBy("at"))
    counted = _with_rooms(spark, data_dir, per_instant.withColumn("taken", taken), "inner").where("rooms > 0")
    return counted.groupBy("hotel_id", "night").agg(
        F.min(F.when(F.col("taken") >= F.col("rooms"), F.col("at"))).alias("sold_out_at"), F.first("rooms").alias("rooms"),
        F.sum("change").alias("final_stays")).where("sold_out_at is not null")


SELL_OUT_SQL = f"""
WITH {MEASURED_CTE},
versions AS (SELECT DISTINCT id, date_time, hotel_id, srch_ci, srch_co, diff_days FROM classified),
spans AS (SELECT *, lead(date_time) OVER (PARTITION BY id ORDER BY date_time) AS replaced FROM versions),
nights AS (
  SELECT hotel_id, date_time, replaced, CAST(unnest(generate_series(srch_ci, srch_co - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM spans WHERE hotel_id IS NOT NULL AND diff_days BETWEEN 1 AND 30
),
rooms AS (
  SELECT DISTINCT n.hotel_id, n.night, r.rooms FROM nights n ASOF JOIN (SELECT DISTINCT * FROM hotel_rooms) r
  ON n.hotel_id = r.hotel_id AND n.night >= r.valid_from
),
instants AS (
  SELECT a.hotel_id, a.night, a.date_time AS moment,
         count(*) FILTER (WHERE b.date_time <= a.date_time AND (b.replaced IS NULL OR b.replaced > a.date_time)) AS taken
  FROM (SELECT DISTINCT hotel_id, night, date_time FROM nights) a JOIN nights b USING (hotel_id, night) GROUP BY 1, 2, 3
)
SELECT hotel_id, night, min(moment) AS sold_out_at, any_value(rooms) AS rooms,
       (SELECT count(*) FROM nights b WHERE b.hotel_id = i.hotel_id AND b.night = i.night AND b.replaced IS NULL) AS final_stays
FROM instants i JOIN rooms USING (hotel_id, night) WHERE rooms > 0 AND taken >= rooms GROUP BY 1, 2
"""


def hotel_market_penetration(spark: SparkSession, data_dir: str, first: str = "2016-01-01", last: str = "2017-12-31") -> DataFrame:
    """Monthly occupancy of each hotel against that of all hotels in its city.

    Only nights count on which the hotel has rooms. Above 1, ``penetration`` says
    that a hotel wins more than its share of the city's stays.
    """
    open_ = _room_counts(spark, data_dir).where("rooms > 0")
    begins, ends = (F.lit(day).cast("date") for day in (first, last))
    since, until = F.greatest("valid_from", begins), F.least(F.coalesce(F.date_sub("until", 1), ends), ends)
    nights = open_.where(since <= until).select("hotel_id", "rooms", F.explode(F.sequence(since, until)).alias("night"))
    monthly = (nights.join(hotel_nights_per_day(spark, data_dir), ["hotel_id", "night"], "left")
               .groupBy("hotel_id", month_start("night").alias("month"))
               .agg(F.sum("rooms").alias("room_nights"), F.coalesce(F.sum("stays"), F.lit(0)).alias("sold")))
    cities = Tables(data_dir).hotels(spark).select(
        F.col("id").alias("hotel_id"), normalize_place("country").alias("country"), normalize_place("city").alias("city"))
    market = Window.partitionBy("country", "city", "month")
    shares = monthly.join(cities, "hotel_id").withColumns({
        "occupancy": F.col("sold") / F.col("room_nights"),
        "market_occupancy": F.sum("sold").over(market) / F.sum("room_nights").over(market)})
    return shares.select("hotel_id", "month", "room_nights", "sold", "occupancy", "market_occupancy",
                         F.when(F.col("market_occupancy") > 0, F.col("occupancy") / F.col("market_occupancy")).alias("penetration"))


PENETRATION_SQL = f"""
WITH {MEASURED_CTE},
latest AS (SELECT * FROM classified QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1),
stays AS (
  SELECT hotel_id, CAST(unnest(generate_series(srch_ci, srch_co - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM latest WHERE diff_days BETWEEN 1 AND 30
),
sold AS (SELECT hotel_id, night, count(*) AS n FROM stays GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2017-12-31', INTERVAL 1 DAY)) AS DATE) AS night),
open_nights AS (
  SELECT h.id AS hotel_id, lower(nfc_normalize(trim(h.country))) AS country, lower(nfc_normalize(trim(h.city))) AS city,
         d.night, r.rooms
  FROM hotels h CROSS JOIN days d ASOF JOIN (SELECT DISTINCT * FROM hotel_rooms) r
  ON r.hotel_id = h.id AND d.night >= r.valid_from
),
monthly AS (
  SELECT hotel_id, country, city, CAST(date_trunc('month', night) AS DATE) AS month, sum(rooms) AS room_nights,
         coalesce(sum(n), 0) AS sold
  FROM open_nights LEFT JOIN sold USING (hotel_id, night) WHERE rooms > 0 GROUP BY ALL
),
shares AS (
  SELECT *, sold / room_nights AS occupancy,
         sum(sold) OVER (PARTITION BY country, city, month) / sum(room_nights) OVER (PARTITION BY country, city, month) AS market
  FROM monthly
)
SELECT hotel_id, month, CAST(room_nights AS BIGINT) AS room_nights, CAST(sold AS BIGINT) AS sold, occupancy,
       market AS market_occupancy, CASE WHEN market > 0 THEN occupancy / market END AS penetration
FROM shares
"""
