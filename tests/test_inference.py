"""Column types taken from the values present, on rows made up for each rule."""

import random

import pytest

from staylens.sources.inference import infer_types

COLUMNS = {
    "int": ["1", "-7", "+3", "007", "2147483647", None, "", "  "],
    "bigint": ["1", "2147483648", "-9223372036854775808", " "],
    "double": ["1", "5.0", ".5", "5.", "-1e-3"],
    "double, whole numbers beyond 64 bits": ["9223372036854775808", "1"],
    "date": ["2016-02-29", "2017-12-31", ""],
    "string, a day that is none": ["2016-02-29", "2017-02-29"],
    "string, numbers and days": ["1", "2016-01-01"],
    "string, spaces around a number": ["1", " 2"],
    "string, nothing present": [None, "", " \t"],
    "string, names of numbers": ["NaN", "Infinity", "1d", "0x1", "٣"],
}


def test_narrowest_type_that_all_present_values_read_as(spark):
    width = max(map(len, COLUMNS.values()))
    rows = list(zip(*(values + [None] * (width - len(values)) for values in COLUMNS.values()), strict=True))
    schema = ", ".join(f"c{i} string" for i in range(len(COLUMNS)))
    for seed in range(2):  # the order of rows and their split don't matter
        random.Random(seed).shuffle(rows)
        types = infer_types(spark.createDataFrame(rows, schema).repartition(seed + 1)).collect()
        assert [t.name for t in types] == [f"c{i}" for i in range(len(COLUMNS))]
        assert [t.type for t in types] == [rule.split(",")[0] for rule in COLUMNS]
        assert [t.filled for t in types] == [sum(bool(v and v.strip()) for v in c) for c in COLUMNS.values()]


def test_no_rows(spark):
    types = infer_types(spark.createDataFrame([], "a string, b string")).collect()
    assert [tuple(t) for t in types] == [("a", "string", 0), ("b", "string", 0)]
