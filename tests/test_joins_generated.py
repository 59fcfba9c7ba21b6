"""The size-checked, skew-aware join against a plain-Python join, on
generated tables with a hot key, null keys and repeated keys."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators.joins import join_dimension

keys = st.one_of(st.none(), st.integers(0, 6))
fact_rows = st.lists(st.tuples(st.integers(0, 10**6), keys), max_size=60)
hot_rows = st.integers(0, 40)
dim_rows = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=20)


def brute_force(fact, dim, how):
    out = []
    for fid, k in fact:
        partners = [v for dk, v in dim if k is not None and dk == k]
        if how == "inner":
            out += [(k, fid, v) for v in partners]
        elif how == "left":
            out += [(k, fid, v) for v in partners] or [(k, fid, None)]
        elif how == "left_semi":
            out += [(k, fid)] if partners else []
        else:
            out += [] if partners else [(k, fid)]
    return Counter(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact=fact_rows, hot=hot_rows, dim=dim_rows,
       limit=st.sampled_from([0, 1, 3, 1000]), share=st.sampled_from([0.05, 0.2, 0.5]),
       salts=st.integers(1, 5),
       how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_join_dimension_matches_brute_force(spark, fact, hot, dim, limit, share, salts, how):
    # One key is made to hold many of the fact rows.
    fact = fact + [(10**7 + i, 3) for i in range(hot)]
    big = spark.createDataFrame(fact, "fid long, k long")
    small = spark.createDataFrame(dim, "k long, v long")
    got = join_dimension(big, small, "k", how=how, max_broadcast_rows=limit,
                         hot_share=share, salts=salts)
    cols = ["k", "fid", "v"] if how in ("inner", "left") else ["k", "fid"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == brute_force(fact, dim, how)
