"""Command line: run the stay report, any table-folder job, or a stream.

    python -m staylens report --bookings DIR_2016 DIR_2017 --weather CSV_DIR --out OUT
    python -m staylens job count_stays --data DIR --out OUT [--format parquet|csv|json]
    python -m staylens stream static-enrich --bookings DIR --weather PARQUET --out OUT --checkpoint CKPT

With spark-submit, pass this module's file as the application; the session
takes its master and resources from the submit command.
"""

from __future__ import annotations

import argparse
import sys

from staylens.plans import (
    audits, bookings, borrowed, capacity, enrichment, exports, index_sync, reports, sketches)
from staylens.session import build_session
from staylens.streaming import jobs

# Jobs that read their tables (bookings.parquet, hotel_weather.parquet, hotels.parquet
# and, for some, hotel_rooms.parquet or booking_arrivals.parquet) from one folder and return a table.
TABLE_JOBS = {
    f.__name__: f for f in (
        reports.count_stays, reports.hotel_window_total, reports.hotel_class_share,
        reports.hotel_stay_summary, reports.stay_report_month_blind, reports.stay_report_mode_diff,
        reports.stay_report_current, reports.stay_report_current_by_country,
        reports.stay_class_totals,
        reports.avg_temperature_by_stay_class, reports.distinct_stays_per_hotel,
        enrichment.enrich_stays, enrichment.enrich_current_stays, enrichment.booking_weather_pairs,
        enrichment.passing_weather, enrichment.read_weather, enrichment.stay_weather_during_stay,
        bookings.booking_stay_class, bookings.month_blind_stay_dates, bookings.dedupe_bookings,
        bookings.latest_booking_versions, bookings.booking_version_history,
        bookings.stay_class_by_year, bookings.stay_class_by_country, bookings.stays_by_city,
        bookings.stay_length_histogram, bookings.checkins_per_month, bookings.hotel_nights_per_day,
        bookings.top_hotels_by_stays, bookings.avg_stay_length_per_hotel,
        bookings.booking_lead_time_per_hotel, bookings.bookings_per_day,
        bookings.stay_type_trend_monthly, bookings.hotel_erroneous_rate,
        bookings.hotel_year_over_year, audits.unmatched_bookings, audits.unknown_hotel_bookings,
        audits.hotels_without_weather, audits.weather_hotels_without_bookings,
        audits.enrichment_reconciliation, audits.booking_fanout, audits.weather_conflicts,
        audits.weather_summary_per_hotel, sketches.approx_distinct_bookings_per_hotel,
        sketches.approx_stay_length_quantiles, sketches.approx_heavy_hitter_hotels,
        capacity.hotel_occupancy_rate, capacity.hotel_sell_out_times, capacity.hotel_market_penetration,
        capacity.hotel_booking_pace, capacity.hotel_skew_plan, capacity.booking_arrival_lateness,
        exports.sorted_stay_export, borrowed.fill_hotel_weather, index_sync.sync_search_index,
    )
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="staylens", description=__doc__.splitlines()[0])
    p.add_argument("--master", help="Spark master; omit under spark-submit")
    p.add_argument("--shuffle-partitions", type=int)
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="per-hotel stay-class report as one sorted ';' CSV")
    r.add_argument("--bookings", nargs="+", required=True, help="year directories of the feed")
    r.add_argument("--weather", required=True, help="headerless weather CSV folder")
    r.add_argument("--out", required=True, help="output folder; must not exist")

    j = sub.add_parser("job", help="run a job over a table folder and write its result")
    j.add_argument("name", choices=sorted(TABLE_JOBS))
    j.add_argument("--data", required=True, help="folder with the three Parquet tables")
    j.add_argument("--out", required=True, help="output folder; must not exist")
    j.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    s = sub.add_parser("stream", help="start a streaming job and run until stopped")
    s.add_argument("name", choices=["static-enrich", "enrich", "enrich-search", "sliding-counts",
                                    "daily-counts", "dedupe", "upsert", "quarantine"])
    s.add_argument("--bookings", required=True, help="folder where booking files arrive")
    s.add_argument("--glob", help="file-name pattern of booking files in that folder")
    s.add_argument("--weather", help="weather folder (stream) or table path (static)")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True, help="this query's own checkpoint folder")
    s.add_argument("--available-now", action="store_true",
                   help="process what has arrived, then stop")
    s.add_argument("--salts", type=int, default=1,
                   help="enrich, enrich-search: join keys per hotel, to split hot hotels")
    return p


def _start_stream(spark, a):
    common = {"bookings_glob": a.glob, "available_now": a.available_now}
    with_weather = {
        "static-enrich": jobs.start_static_enrich,
        "enrich": jobs.start_enrich_to_parquet,
        "enrich-search": jobs.start_enrich_to_search,
        "sliding-counts": jobs.start_sliding_stay_counts,
    }
    bookings_only = {
        "daily-counts": jobs.start_daily_booking_counts,
        "dedupe": jobs.start_dedupe_bookings,
        "upsert": jobs.start_upsert_bookings,
        "quarantine": jobs.start_quarantine_bookings,
    }
    if a.name in ("enrich", "enrich-search"):
        common["salts"] = a.salts
    if a.name in with_weather:
        if not a.weather:
            raise SystemExit(f"{a.name} needs --weather")
        return with_weather[a.name](spark, a.bookings, a.weather, a.out, a.checkpoint, **common)
    return bookings_only[a.name](spark, a.bookings, a.out, a.checkpoint, **common)


def main(argv: list[str] | None = None) -> int:
    a = _parser().parse_args(argv)
    spark = build_session(master=a.master, shuffle_partitions=a.shuffle_partitions)
    if a.command == "report":
        reports.stay_report_job(spark, a.bookings, a.weather, a.out)
    elif a.command == "job":
        TABLE_JOBS[a.name](spark, a.data).write.mode("errorifexists").format(a.format).save(a.out)
    else:
        _start_stream(spark, a).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
