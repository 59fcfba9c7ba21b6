"""Keep a search index up to date by its changes instead of filling it anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.documents import (
    assembled_index_entry,
    bulk_delete_entry,
    document_id,
    json_fields,
)
from staylens.operators.bookings import latest_versions, with_stay
from staylens.operators.joins import join_dimension
from staylens.operators.weather import WEATHER_VALUE_COLUMNS, passing_weather
from staylens.plans.enrichment import ENRICHED_DOCUMENT_KEYS
from staylens.plans.sqltext import MEASURED_CTE
from staylens.session import new_work_dir
from staylens.sinks.search import write_bulk_entries
from staylens.sources import Tables

CHANGE = ["id", "hotel_id", "wthr_date", "action", "srch_ci", "srch_co"]


def booking_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """The current bookings whose documents differ between the feeds ``before`` and ``now``.

    Columns ``id``, ``action``, ``hotel_id`` and the stay. A booking that moved
    to another hotel has one row for each of the two.
    """
    def current(feed: DataFrame, name: str) -> DataFrame:
        rows = latest_versions(feed.select("id", "date_time", "hotel_id", "srch_ci", "srch_co"))
        return with_stay(rows).select("id", F.struct("hotel_id", "srch_ci", "srch_co", "diff_days", "stay_type").alias(name))

    changed = current(before, "old").join(current(now, "new"), "id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    moved = ~F.col("old.hotel_id").eqNullSafe(F.col("new.hotel_id"))
    return changed.select("id", F.explode(F.array_compact(F.array(
        F.when(F.col("new.hotel_id").isNotNull(), F.struct(F.lit("index").alias("action"), F.col("new").alias("stay"))),
        F.when(F.col("old.hotel_id").isNotNull() & moved, F.struct(
            F.lit("delete").alias("action"), F.struct(
                "old.hotel_id", *[F.lit(None).cast(t).alias(c) for c, t in (
                    ("srch_ci", "date"), ("srch_co", "date"), ("diff_days", "int"), ("stay_type", "string"))]).alias("stay")))
    ))).alias("s")).select("id", "s.action", "s.stay.*")


def document_changes(changed: DataFrame, weather: DataFrame) -> DataFrame:
    """The documents that ``booking_changes`` writes or removes: one per day with a passing reading."""
    values = [c for c in WEATHER_VALUE_COLUMNS if c != "wthr_date"]
    days = (passing_weather(weather).where(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id", "wthr_date").agg(F.max(F.struct(*values)).alias("reading")))
    return join_dimension(changed, days, "hotel_id").select(*CHANGE, "diff_days", "stay_type", "reading.*")


def index_changes(before: DataFrame, now: DataFrame, weather: DataFrame) -> DataFrame:
    """The documents to write or remove when the booking feed grew from ``before`` to ``now``.

    The index holds a document per current booking and day with a passing
    reading of its hotel. Bookings are compared before they meet the readings, so
    only those that changed make documents. Columns ``CHANGE`` and those of the
    day's reading; of several readings of a day the largest stands.
    """
    return document_changes(booking_changes(before, now), weather)


def write_changes(changes: DataFrame, folder: str, index: str = "stays", compression: str | None = None) -> None:
    """Write changes as bulk-API files, under the ids of the full export; ``folder`` must not exist.

    Loading them twice, or beside the full export, leaves the same documents.
    """
    docs = changes.withColumn("doc_id", document_id(*ENRICHED_DOCUMENT_KEYS))
    fields = [c for c in docs.columns if c != "action"]
    entry = F.when(F.col("action") == "delete", bulk_delete_entry(index, F.col("doc_id"))).otherwise(
        assembled_index_entry(index, F.col("doc_id"), json_fields(fields)))
    write_bulk_entries(docs.select(entry.alias("value")), folder, compression)


def sync_search_index(spark: SparkSession, data_dir: str, built_at: str = "2017-07-01T00:00:00Z") -> DataFrame:
    """Write what changed since an index was built from the rows that had arrived by ``built_at``; return the changes.

    The bookings that changed are found once and kept, so only their meeting
    with the readings is repeated for the rows returned.
    """
    t = Tables(data_dir)
    arrived = (spark.read.parquet(f"{data_dir}/booking_arrivals.parquet")
               .where(F.col("received_at") < F.lit(built_at).cast("timestamp")).select("id", "date_time").distinct())
    bookings = t.bookings(spark)
    folder = new_work_dir(spark, "index-changes")
    booking_changes(bookings.join(arrived, ["id", "date_time"], "left_semi"), bookings).write.parquet(f"{folder}/bookings")
    changes = document_changes(spark.read.parquet(f"{folder}/bookings"), t.weather(spark))
    write_changes(changes, f"{folder}/documents", compression="gzip")
    return changes.select(*CHANGE)


INDEX_CHANGES_SQL = f"""
WITH {MEASURED_CTE},
old_rows AS (
  SELECT * FROM classified WHERE (id, date_time) IN (
    SELECT (id, date_time) FROM booking_arrivals WHERE received_at < TIMESTAMPTZ '2017-07-01 00:00:00+00')
),
days AS (SELECT DISTINCT _c0 AS hotel_id, _c13 AS wthr_date FROM hotel_weather WHERE _c11 > 0 OR _c12 > 0),
old_index AS (
  SELECT id, hotel_id, wthr_date, srch_ci, srch_co
  FROM (SELECT * FROM old_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1) JOIN days USING (hotel_id)
),
new_index AS (
  SELECT id, hotel_id, wthr_date, srch_ci, srch_co
  FROM (SELECT * FROM classified QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1) JOIN days USING (hotel_id)
)
SELECT id, hotel_id, wthr_date, CASE WHEN n.found IS NULL THEN 'delete' ELSE 'index' END AS action, n.srch_ci, n.srch_co
FROM (SELECT *, 1 AS found FROM old_index) o FULL JOIN (SELECT *, 1 AS found FROM new_index) n USING (id, hotel_id, wthr_date)
WHERE o.found IS NULL OR n.found IS NULL OR o.srch_ci IS DISTINCT FROM n.srch_ci OR o.srch_co IS DISTINCT FROM n.srch_co
"""
