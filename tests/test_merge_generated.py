"""Merging batches into the current-bookings table against a plain-Python
latest-version pick, on generated feeds cut into batches in any order."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators.merge import current_table, merge_batch
from staylens.schemas import BOOKING_COLUMNS, BOOKINGS

T0 = dt.datetime(2016, 1, 1)  # naive: tests run with TZ=UTC

# Made-up booking versions: few ids, so ids repeat with several times.
versions = st.lists(st.tuples(st.integers(1, 8), st.integers(0, 20), st.sampled_from(
    ["2016-03-05", "2016-03-09", None])), min_size=1, max_size=25)


def _rows(triples):
    # Rows equal in (id, time) are copies: derive everything else from them.
    return [(i, T0 + dt.timedelta(hours=h), i * 10, "2016-03-01", co if h % 2 else None,
             None, h, None, 2016) for i, h, co in triples]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(triples=versions, cuts=st.lists(st.integers(0, 2), min_size=25, max_size=25),
       order=st.permutations([0, 1, 2]))
def test_any_split_and_order_gives_the_latest_versions(spark, triples, cuts, order):
    # The check-out of a version depends only on (id, hour), as the feed promises.
    triples = [(i, h, "2016-03-05" if (i + h) % 3 else None) for i, h, _ in triples]
    rows = _rows(triples)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    for b in order:
        part = [r for r, c in zip(rows, cuts) if c == b]
        if part:
            merge_batch(table, spark.createDataFrame(part, BOOKINGS), BOOKING_COLUMNS)
    latest = {}
    for r in rows:
        if r[0] not in latest or r[1] > latest[r[0]][1]:
            latest[r[0]] = r
    got = {r.id: tuple(r) for r in current_table(spark, table).collect()}
    assert got == {k: tuple(v) for k, v in latest.items()}
