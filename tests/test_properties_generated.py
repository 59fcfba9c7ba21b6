"""Date reading and stay classes against a plain-Python reading, on
generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions import classify_stay, parse_iso_date, stay_length

_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_reading(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def python_class(days):
    if days is None or days < 1 or days > 30:
        return "Erroneous_data"
    if days == 1:
        return "Short_stay"
    if days <= 7:
        return "Standart_stay"
    if days <= 14:
        return "Standart_extended stay"
    return "Long_stay"


date_like = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}",
              st.integers(1, 9999), st.integers(0, 19), st.integers(0, 39)),
    st.builds(lambda d, pad: pad[0] + d.isoformat() + pad[1],
              st.dates(), st.sampled_from([(" ", ""), ("", " "), ("", "T00:00"), ("", "\n")])),
    st.text(alphabet="0123456789-/ ０１２x", max_size=12),
    st.none(),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(date_like, date_like), min_size=1, max_size=40))
def test_reading_and_classes_match_plain_python(spark, rows):
    # Year 0000 is a valid ISO year (1 BC) that Python's dates cannot hold.
    assume(not any(t is not None and t.startswith("0000") for pair in rows for t in pair))
    df = spark.createDataFrame(rows, "ci string, co string")
    out = df.select(
        parse_iso_date("ci").alias("ci_d"), parse_iso_date("co").alias("co_d"),
        stay_length(parse_iso_date("ci"), parse_iso_date("co")).alias("n"),
        classify_stay(stay_length(parse_iso_date("ci"), parse_iso_date("co"))).alias("c"),
    ).collect()
    for (ci, co), r in zip(rows, out):
        a, b = python_reading(ci), python_reading(co)
        assert (r.ci_d, r.co_d) == (a, b), (ci, co)
        n = (b - a).days if a and b else None
        assert r.n == n
        assert r.c == python_class(n)


def test_order_of_rows_is_kept(spark):
    # createDataFrame keeps the list order in a single local partition scan.
    df = spark.createDataFrame([("2016-01-01",), ("x",)], "s string").coalesce(1)
    assert [r[0] for r in df.select(F.col("s")).collect()] == ["2016-01-01", "x"]
