"""Booking pace, occupancy and lateness, with rows written by hand for each rule."""

import datetime as dt

import pytest
from conftest import duck_for, plan_text, rows_of, sql_rows

from staylens.plans import capacity
from staylens.schemas import BOOKINGS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def write_bookings(spark, folder: str, rows) -> str:
    names = ("id", "date_time", "hotel_id", "srch_ci", "srch_co")
    data = [{**dict.fromkeys(BOOKINGS.fieldNames()), **dict(zip(names, (i, at(t), *rest), strict=True)), "ci_year": 2016}
            for i, t, *rest in rows]
    spark.createDataFrame(data, BOOKINGS).repartition(3).write.parquet(f"{folder}/bookings.parquet")
    return folder


def test_booking_pace_follows_what_was_known_at_each_month_start(spark, tmp_folder):
    """Made-up bookings of May 2016: moved, cancelled by bad dates, booked at the very start of a month."""
    folder = write_bookings(spark, tmp_folder, [
        (1, "2016-01-10", 7, "2016-05-01", "2016-05-03"),
        (1, "2016-03-01", 7, "2016-05-01", "2016-05-06"),  # holds from April on: March begins at this very instant
        (1, "2016-03-01", 7, "2016-05-01", "2016-05-06"),
        (2, "2016-02-01", 7, "2016-05-20", "2016-05-21"),
        (2, "2016-03-15", 7, "2016-05-20", "n/a"),
        (3, "2016-04-30T23:59:59.999999", 7, "2016-05-31", "2016-06-30"),
        (4, "2016-05-01", 7, "2016-05-31", "2016-06-30"),  # too late for any snapshot of its month
        (5, "2016-01-01", None, "2016-05-31", "2016-06-01"),
        (6, "2016-04-02", 8, "2016-05-02", "2016-05-04"),
        (6, "2016-04-03", 9, "2016-06-02", "2016-06-04"),  # another hotel and month before anyone could know
    ])
    may = dt.date(2016, 5, 1)
    assert rows_of(capacity.hotel_booking_pace(spark, folder)) == sorted([
        (7, may, dt.date(2016, 2, 1), 1, 2), (7, may, dt.date(2016, 3, 1), 2, 3), (7, may, dt.date(2016, 4, 1), 1, 5),
        (7, may, dt.date(2016, 5, 1), 2, 35), (9, dt.date(2016, 6, 1), dt.date(2016, 5, 1), 1, 2),
        (9, dt.date(2016, 6, 1), dt.date(2016, 6, 1), 1, 2)])


def test_booking_pace_matches_sql(spark, sf0001):
    assert rows_of(capacity.hotel_booking_pace(spark, sf0001)) == sql_rows(duck_for(sf0001), capacity.BOOKING_PACE_SQL)


def test_hot_hotels_match_sql(spark, sf001):
    plan = capacity.hotel_skew_plan(spark, sf001)
    assert rows_of(plan.drop("splits")) == sql_rows(duck_for(sf001), capacity.HOT_HOTELS_SQL)
    assert {len(r.splits) for r in plan.collect()} == {2}


@pytest.mark.parametrize("job, sql", [(capacity.hotel_sell_out_times, capacity.SELL_OUT_SQL),
                                      (capacity.hotel_market_penetration, capacity.PENETRATION_SQL)])
def test_room_reports_match_sql(spark, sf001, job, sql):
    assert rows_of(job(spark, sf001)) == sql_rows(duck_for(sf001), sql)


def test_a_night_sells_out_when_versions_of_one_instant_are_in(spark, tmp_folder):
    """Made-up bookings of a hotel with two rooms: at noon one stay leaves the night as another comes."""
    write_bookings(spark, tmp_folder, [
        (1, "2016-01-01", 7, "2016-05-01", "2016-05-03"), (2, "2016-01-02", 7, "2016-05-01", "2016-05-02"),
        (1, "2016-01-03T12:00", 7, "2016-05-02", "2016-05-03"), (3, "2016-01-03T12:00", 7, "2016-05-02", "2016-05-03"),
        (2, "2016-01-04", 7, "n/a", "2016-05-02")])
    rooms = [(7, dt.date(2016, 1, 1), 2), (7, dt.date(2016, 5, 3), 1)]
    spark.createDataFrame(rooms, "hotel_id long, valid_from date, rooms int").write.parquet(f"{tmp_folder}/hotel_rooms.parquet")
    assert [(r.night.day, r.sold_out_at.day, r.rooms, r.final_stays) for r in
            capacity.hotel_sell_out_times(spark, tmp_folder).orderBy("night").collect()] == [(1, 2, 2, 0), (2, 3, 2, 2)]


def test_sell_out_times_shuffle_each_night_of_a_version_once(spark, sf0001):
    plan = plan_text(capacity.hotel_sell_out_times(spark, sf0001), "simple")
    by_night = [line for line in plan.splitlines() if "hashpartitioning(hotel_id" in line and ", night#" in line]
    assert len(by_night) == 1 and "REPARTITION_BY_COL" in by_night[0]


def test_occupancy_uses_the_room_count_in_force(spark, tmp_folder):
    write_bookings(spark, tmp_folder, [(i, "2016-01-01", hotel, "2016-05-01", f"2016-05-0{last}")
                                       for i, (hotel, last) in enumerate([(7, 4), (7, 3), (7, 2), (8, 2), (9, 2)])])
    rooms = [(7, dt.date(2016, 5, 2), 4), (7, dt.date(2016, 5, 2), 4), (7, dt.date(2016, 5, 3), 0), (8, dt.date(2015, 1, 1), None)]
    spark.createDataFrame(rooms, "hotel_id long, valid_from date, rooms int").write.parquet(f"{tmp_folder}/hotel_rooms.parquet")
    first, second, third = (dt.date(2016, 5, day) for day in (1, 2, 3))
    assert rows_of(capacity.hotel_occupancy_rate(spark, tmp_folder)) == [
        (7, first, 3, None, None), (7, second, 2, 4, 0.5), (7, third, 1, 0, None), (8, first, 1, None, None),
        (9, first, 1, None, None)]


def test_lateness_counts_what_each_delay_would_drop(spark, tmp_folder):
    arrivals = [(1, "2016-01-01T10:00", "2016-01-01T11:00"), (2, "2016-01-01T08:00", "2016-01-01T11:00"),
                (3, "2016-01-01T07:30", "2016-01-01T12:00"),  # 2.5 hours behind the newest event of earlier files
                (2, "2016-01-01T08:00", "2016-01-01T12:00"),  # a late copy; its version came in time
                (4, "2016-01-01T11:30", "2016-01-01T12:00"), (5, "2016-01-01T12:00", None)]
    rows = [(i, at(event), at(landed) if landed else None) for i, event, landed in arrivals]
    spark.createDataFrame(rows, "id long, date_time timestamp, received_at timestamp").write.parquet(
        f"{tmp_folder}/booking_arrivals.parquet")
    assert rows_of(capacity.booking_arrival_lateness(spark, tmp_folder)) == [(0, 3, 2, 1), (2, 1, 1, 1), (3, 1, 0, 0)]
