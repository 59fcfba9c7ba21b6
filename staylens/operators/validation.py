"""Row validation: named rules, every failed rule reported, in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_iso_date

Rule = tuple[str, Column]


def failed_rules(rules: Sequence[Rule]) -> Column:
    """An array of the names of the rules a row fails, in rule order.

    Each rule is a (name, failure condition) pair; a null condition counts as
    passing.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def booking_rules(max_nights: int = 30) -> list[Rule]:
    """Rules for a booking row, in reporting order."""
    ci = parse_iso_date("srch_ci")
    co = parse_iso_date("srch_co")
    nights = F.datediff(co, ci)
    return [
        ("hotel_id_null", F.col("hotel_id").isNull()),
        ("srch_ci_invalid", ci.isNull()),
        ("srch_co_invalid", co.isNull()),
        ("stay_not_positive", nights <= 0),
        ("stay_over_30" if max_nights == 30 else f"stay_over_{max_nights}", nights > max_nights),
        ("ci_year_mismatch", F.year(ci) != F.col("ci_year")),
    ]


def weather_rules(f_range: tuple[float, float] = (-80.0, 140.0),
                  c_range: tuple[float, float] = (-60.0, 60.0),
                  max_unit_gap: float = 0.5) -> list[Rule]:
    """Rules for a named weather reading, in reporting order."""
    f, c = F.col("avg_tmpr_f"), F.col("avg_tmpr_c")
    f_out = (f < f_range[0]) | (f > f_range[1])
    c_out = (c < c_range[0]) | (c > c_range[1])
    f_in = f.between(*f_range)
    c_in = c.between(*c_range)
    lat, lng = F.col("lat"), F.col("lng")
    return [
        ("hotel_id_null", F.col("hotel_id").isNull()),
        ("date_null", F.col("wthr_date").isNull()),
        ("temperature_missing", f.isNull() & c.isNull()),
        ("temperature_out_of_range", F.coalesce(f_out, F.lit(False)) | F.coalesce(c_out, F.lit(False))),
        ("units_disagree", f_in & c_in & (F.abs(c - (f - 32) * 5 / 9) > max_unit_gap)),
        ("coordinates_invalid", lat.isNull() | lng.isNull() | (F.abs(lat) > 90) | (F.abs(lng) > 180)),
    ]


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``reasons`` (failed rule names) and ``status`` (clean/quarantine)."""
    out = df.withColumn("reasons", failed_rules(rules))
    return out.withColumn(
        "status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine")))


def write_validated(validated: DataFrame, output: str) -> None:
    """Write clean and quarantined rows in one pass, as two partitions.

    ``output/status=clean`` is the clean table, ``output/status=quarantine``
    the quarantine with reasons. One write means one scan of the input.
    """
    validated.write.mode("errorifexists").partitionBy("status").parquet(output)
