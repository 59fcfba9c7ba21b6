"""Booking-side steps: stay measurement, versions and current bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import month_blind_date, parse_iso_date
from staylens.functions.stays import DEFAULT_CLASSES, StayClasses, classify_stay, stay_length

CALENDAR = "calendar"
MONTH_BLIND = "month_blind"
DATE_MODES = (CALENDAR, MONTH_BLIND)


def with_stay(df: DataFrame, date_mode: str = CALENDAR,
              classes: StayClasses = DEFAULT_CLASSES) -> DataFrame:
    """Replace ``srch_ci``/``srch_co`` text by dates and add ``diff_days`` and
    ``stay_type``.

    ``date_mode="calendar"`` reads dates as written. ``"month_blind"`` moves
    each valid date to January of its year first, reproducing an old job whose
    parser read the month as minutes. Bad text becomes a null date and the
    row is kept, labelled erroneous.
    """
    if date_mode not in DATE_MODES:
        raise ValueError(f"date_mode must be one of {DATE_MODES}")
    ci = parse_iso_date("srch_ci")
    co = parse_iso_date("srch_co")
    if date_mode == MONTH_BLIND:
        ci, co = month_blind_date(ci), month_blind_date(co)
    out = df.withColumns({"srch_ci": ci, "srch_co": co})
    out = out.withColumn("diff_days", stay_length("srch_ci", "srch_co"))
    return out.withColumn("stay_type", classify_stay("diff_days", classes))


def latest_versions(df: DataFrame) -> DataFrame:
    """Current bookings: per id, the row with the latest ``date_time``.

    Rows equal in (id, date_time) are copies, so any one of them will do and
    the result does not depend on row order. The filter on ``row_number``
    lets Spark cut each id to one row per task before the shuffle, so copies
    and old versions never cross the network.
    """
    w = Window.partitionBy("id").orderBy(F.col("date_time").desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def distinct_versions(df: DataFrame, key: tuple[str, ...] = ("id", "date_time")) -> DataFrame:
    """One row per booking version, identified by (id, date_time)."""
    return df.dropDuplicates(list(key))
