"""The enrichment: bookings joined to their hotel's passing weather readings.

The join key is the hotel id alone, so a booking repeats once per passing
reading of its hotel, and repeats on either side multiply. Reports count those
enriched rows, not distinct bookings.

Two forms are offered:

- ``enrich`` builds the enriched rows themselves, for exports.
- ``enriched_counts`` gives the same per-group row counts without building
  them: it counts bookings per (hotel, group) and multiplies by the hotel's
  passing-reading count. Both sides are pre-aggregated before any shuffle,
  so a hot hotel costs no more than any other, and the join is between two
  small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.bookings import CALENDAR, with_stay
from staylens.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from staylens.operators.weather import (
    WEATHER_VALUE_COLUMNS,
    passing_counts_per_hotel,
    passing_weather,
)
from staylens.schemas import ENRICHED_COLUMNS

BOOKING_KEYS = ["id", "hotel_id", "srch_ci", "srch_co"]


def stays(bookings: DataFrame, date_mode: str = CALENDAR, keep: Sequence[str] = ()) -> DataFrame:
    """Bookings with a hotel id, projected to the used columns and measured."""
    cols = BOOKING_KEYS + [c for c in keep if c not in BOOKING_KEYS]
    return with_stay(bookings.select(*cols).where(F.col("hotel_id").isNotNull()), date_mode)


def enrich(bookings: DataFrame, weather: DataFrame, date_mode: str = CALENDAR,
           keep: Sequence[str] = (), static_weather: bool = True,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
           stream_salts: int = 1) -> DataFrame:
    """Enriched stays, one row per (booking row, passing weather row) pair.

    ``weather`` has named columns (see ``name_weather_columns``). Dates are
    parsed and stays classified on the booking side, once per booking rather
    than once per pair. Extra booking columns named in ``keep`` follow the
    standard ones. With ``static_weather`` the weather side is broadcast when a
    bounded count proves it small, else shuffled with hot hotels split off;
    set it to False when the weather is itself a stream.

    For two streams, ``stream_salts`` > 1 spreads each hotel over that many
    join keys: a booking takes a salt from a hash of its own fields (the same
    on every replay), and every weather row is copied once per salt. The
    pairs are unchanged; a hot hotel's bookings and state are split across
    that many tasks, at the cost of that many copies of the (small) weather
    state.
    """
    measured = stays(bookings, date_mode, keep)
    readings = (passing_weather(weather).where(F.col("hotel_id").isNotNull())
                .select("hotel_id", *WEATHER_VALUE_COLUMNS))
    if static_weather:
        joined = join_dimension(measured, readings, "hotel_id",
                                max_broadcast_rows=max_broadcast_rows)
    elif stream_salts > 1:
        salt = F.pmod(F.xxhash64(*BOOKING_KEYS), F.lit(stream_salts)).cast("int")
        joined = (measured.withColumn("_salt", salt)
                  .join(readings.withColumn(
                      "_salt", F.explode(F.sequence(F.lit(0), F.lit(stream_salts - 1)))),
                        ["hotel_id", "_salt"])
                  .drop("_salt"))
    else:
        joined = measured.join(readings, "hotel_id")
    extra = [c for c in keep if c not in ENRICHED_COLUMNS]
    return joined.select(*ENRICHED_COLUMNS, *extra)


# The steps of ``enriched_counts`` that gather rows by hotel, and how each splits a hotel that holds
# much of the bookings. Both count inside every task first, so what is gathered needs no split.
COUNT_SPLITS = (
    "bookings per hotel and stay class: none, as each task sends one row per class",
    "readings per hotel, joined to the classes: none, as one row per hotel meets one row per class",
)


def enriched_counts(measured: DataFrame, weather: DataFrame | None,
                    by: Sequence[str] = ("hotel_id", "stay_type"),
                    passing: DataFrame | None = None) -> DataFrame:
    """Enriched-row counts per group, computed without the fan-out.

    ``measured`` holds booking rows (with a hotel id) and the group columns;
    each row stands for as many enriched rows as its hotel has passing
    readings. The group must include ``hotel_id``. ``passing`` may supply the
    per-hotel counts (``hotel_id``, ``passing``) when the caller has them, in
    which case ``weather`` is not read.
    """
    if "hotel_id" not in by:
        raise ValueError("the grouping must include hotel_id")
    per_hotel = passing if passing is not None else passing_counts_per_hotel(weather)
    bookings_per_group = measured.groupBy(*by).agg(F.count(F.lit(1)).alias("_bookings"))
    return (bookings_per_group.join(per_hotel, "hotel_id")
            .select(*by, (F.col("_bookings") * F.col("passing")).alias("count")))
