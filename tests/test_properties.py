"""Laws the results must obey, checked on the tables."""

from pyspark.sql import functions as F

from staylens.operators.enrich import enrich
from staylens.operators.weather import passing_counts_per_hotel
from staylens.plans import bookings, sketches
from staylens.sources import Tables


def test_rows_per_booking_equal_passing_readings(spark, sf0001):
    t = Tables(sf0001)
    per_booking = (enrich(t.bookings(spark), t.weather(spark), keep=["date_time"])
                   .groupBy("id", "date_time", "hotel_id").count())
    copies = t.bookings(spark).groupBy("id", "date_time", "hotel_id").agg(F.count(F.lit(1)).alias("c"))
    expected = (copies.join(passing_counts_per_hotel(t.weather(spark)), "hotel_id")
                .select("id", "date_time", (F.col("c") * F.col("passing")).alias("count")))
    diff = per_booking.join(expected, ["id", "date_time"], "full_outer").where(
        ~F.coalesce(per_booking["count"] == expected["count"], F.lit(False)))
    assert diff.count() == 0


def test_histogram_sums_to_distinct_ids(spark, sf001):
    total = bookings.stay_length_histogram(spark, sf001).agg(F.sum("bookings")).first()[0]
    assert total == Tables(sf001).bookings(spark).select("id").distinct().count()


def test_nights_sum_to_stay_lengths(spark, sf001):
    nights = bookings.hotel_nights_per_day(spark, sf001).groupBy("hotel_id").agg(F.sum("stays").alias("n"))
    lengths = (bookings.current_stays(Tables(sf001).bookings(spark))
               .where(F.col("hotel_id").isNotNull() & (F.col("stay_type") != "Erroneous_data"))
               .groupBy("hotel_id").agg(F.sum("diff_days").alias("n")))
    assert sorted(nights.collect()) == sorted(lengths.collect())


def test_distinct_estimates_within_five_percent(spark, sf001):
    from conftest import duck_for
    est = {r.hotel_id: r.est_bookings
           for r in sketches.approx_distinct_bookings_per_hotel(spark, sf001).collect()}
    exact = dict(duck_for(sf001).execute(sketches.DISTINCT_BOOKINGS_SQL).fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_quantiles_within_rank_error(spark, sf001):
    cur = (bookings.current_stays(Tables(sf001).bookings(spark))
           .where(F.col("hotel_id").isNotNull() & (F.col("stay_type") != "Erroneous_data")))
    values = {}
    for r in cur.select("hotel_id", "diff_days").collect():
        values.setdefault(r.hotel_id, []).append(r.diff_days)
    for r in sketches.approx_stay_length_quantiles(spark, sf001).collect():
        vals = values[r.hotel_id]
        n = len(vals)
        assert r.stays == n
        for q, v in ((0.5, r.median_nights), (0.9, r.p90_nights)):
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_top_hotels_ranked(spark, sf001):
    top = bookings.top_hotels_by_stays(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    keys = [(-r.bookings, r.hotel_id) for r in top]
    assert keys == sorted(keys)
