"""The nearest place against all distances, and the weather borrowed from it."""

import math
import random

import pytest
from conftest import duck_for, rows_of, sql_rows

from staylens.operators.enrich import enrich
from staylens.operators.places import nearest_places
from staylens.plans import borrowed
from staylens.sources import Tables, name_weather_columns, read_weather_table

PLACE = "id long, latitude double, longitude double"


def km(a, b) -> float:
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def nearest(spark, origins, targets):
    found = nearest_places(spark.createDataFrame(origins, PLACE), spark.createDataFrame(targets, PLACE)).collect()
    return {r.id: (r.nearest_id, r.distance_km) for r in found}


@pytest.mark.parametrize("targets, spread", [(300, 180), (300, 0.01), (2, 180)])
def test_equals_a_comparison_of_all(spark, targets, spread):
    rng = random.Random(targets)

    def point(i):  # all over the globe, or a crowd around one place
        return i, max(-90.0, min(90.0, rng.uniform(-1, 1) * spread / 2)), rng.uniform(-1, 1) * spread

    far = [(900, 90.0, 0.0), (901, -90.0, 7.0), (902, 10.0, 180.0), (903, 10.0, -179.99), (904, 0.0, 0.0)]
    origins, others = [point(i) for i in range(100)] + far, [point(i) for i in range(targets)]
    got = nearest(spark, origins, others)
    for i, *place in origins:
        best = min(km(place, p) for _, *p in others)
        assert got[i][1] == pytest.approx(best, abs=1e-6)
        assert km(place, others[got[i][0]][1:]) == pytest.approx(best, abs=1e-6)


def test_date_line_poles_and_ties(spark):
    origins = [(1, 0.0, 179.9), (2, 89.9, 0.0), (3, 20.0, 20.0), (4, 45.0, 180.0)]
    targets = [(10, 0.0, -179.9), (11, 0.0, 179.0), (12, 89.9, 180.0), (13, 88.0, 0.0), (22, 20.0, 20.0), (21, 20.0, 20.0),
               (32, 45.0, 180.0), (31, 45.0, -180.0)]
    got = nearest(spark, origins, targets)
    assert {i: n for i, (n, _) in got.items()} == {1: 10, 2: 12, 3: 21, 4: 31}
    assert nearest(spark, origins, []) == {} and nearest(spark, [], targets) == {}


def test_borrowed_readings_match_sql(spark, sf001):
    assert rows_of(borrowed.fill_hotel_weather(spark, sf001)) == sql_rows(duck_for(sf001), borrowed.BORROWED_WEATHER_SQL)


def test_completed_feed_keeps_all_rows_and_more_bookings(spark, sf001, tmp_folder):
    t, out = Tables(sf001), f"{tmp_folder}/feed"
    borrowed.write_completed_feed(t.hotels(spark), t.weather_feed(spark), out)
    completed, given = read_weather_table(spark, out), t.weather_feed(spark)
    assert given.exceptAll(completed).count() == 0
    added = completed.exceptAll(given)
    assert added.count() == borrowed.fill_hotel_weather(spark, sf001).count() > 0
    hotels = {r.id: (r.name, r.country, r.latitude, r.longitude) for r in t.hotels(spark).collect()}
    assert all(hotels[r._c0] == (r._c1, r._c2, r._c7, r._c8) for r in added.collect())
    before, after = (enrich(t.bookings(spark), w).count() for w in (t.weather(spark), name_weather_columns(completed)))
    assert after > before
