"""Column expressions on hand-made values, including malformed ones."""

import datetime as dt

from conftest import plan_text
from pyspark.sql import functions as F

from staylens.functions import (
    call_classifier,
    classify_stay,
    format_stay_count,
    legacy_epoch_seconds,
    month_blind_date,
    parse_iso_date,
    register_classifier,
    utc_date,
)


def test_parse_iso_date_accepts_only_exact_real_days(spark):
    # Made-up date texts in the shapes the booking feed is known to carry.
    cases = [
        ("2016-03-05", dt.date(2016, 3, 5)),
        ("2016-02-29", dt.date(2016, 2, 29)),
        ("2016-02-30", None),
        ("2017-13-01", None),
        ("2016-3-5", None),
        (" 2016-03-05", None),
        ("2016-03-05 ", None),
        ("2016-03-05 00:00:00", None),
        ("05/03/2016", None),
        ("２０１６-03-05", None),
        ("n/a", None),
        ("NULL", None),
        ("", None),
        ("x" * 5000, None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_classify_stay_boundaries(spark):
    cases = [(None, "Erroneous_data"), (-1, "Erroneous_data"), (0, "Erroneous_data"),
             (1, "Short_stay"), (2, "Standart_stay"), (7, "Standart_stay"),
             (8, "Standart_extended stay"), (14, "Standart_extended stay"),
             (15, "Long_stay"), (30, "Long_stay"), (31, "Erroneous_data"),
             (400, "Erroneous_data")]
    df = spark.createDataFrame([(n,) for n, _ in cases], "n int")
    got = [r[0] for r in df.select(classify_stay("n")).collect()]
    assert got == [label for _, label in cases]


def test_registered_classifier_matches_expression(spark):
    register_classifier(spark, "stay_label_test")
    df = spark.range(-3, 40).selectExpr("CAST(id AS INT) AS n").union(
        spark.createDataFrame([(None,)], "n int"))
    df.createOrReplaceTempView("nights_test")
    via_sql = spark.sql("SELECT n, stay_label_test(n) AS label FROM nights_test")
    via_col = df.select("n", call_classifier("stay_label_test", "n").alias("label"))
    via_expr = df.select("n", classify_stay("n").alias("label"))
    assert sorted(via_sql.collect(), key=str) == sorted(via_expr.collect(), key=str)
    assert sorted(via_col.collect(), key=str) == sorted(via_expr.collect(), key=str)
    plan = plan_text(via_sql)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_blind_and_legacy_epoch(spark):
    df = spark.createDataFrame([("2016-01-30", "2016-02-02"), ("2016-12-30", "2017-01-02"),
                                ("2016-03-05", "2016-04-06")], "ci string, co string")
    out = df.select(
        F.datediff(month_blind_date(parse_iso_date("co")),
                   month_blind_date(parse_iso_date("ci"))).alias("d"),
        legacy_epoch_seconds(parse_iso_date("ci")).alias("e")).collect()
    assert [r.d for r in out] == [-28, 338, 1]
    # 2016-01-30 00:01:00 UTC: the month digit lands in the minutes.
    assert out[0].e == int(dt.datetime(2016, 1, 30, 0, 1, tzinfo=dt.timezone.utc).timestamp())
    assert out[1].e == int(dt.datetime(2016, 1, 30, 0, 12, tzinfo=dt.timezone.utc).timestamp())


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2016, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                                   "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2016, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_format_stay_count(spark):
    df = spark.createDataFrame([("Long_stay", 12)], "t string, c long")
    assert df.select(format_stay_count("t", "c")).first()[0] == "Long_stay, 12"
