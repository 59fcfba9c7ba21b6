"""Streams against batch answers, across stops and restarts."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from conftest import rows_of

from staylens.operators.enrich import enrich
from staylens.operators.joins import join_dimension
from staylens.plans.bookings import latest_booking_versions
from staylens.schemas import BOOKINGS
from staylens.sources import Tables, stream_bookings


def _land(table: pa.Table, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}")


def _split_bookings(data_dir: str):
    b = pq.read_table(f"{data_dir}/bookings.parquet")
    return (b.filter(pc.equal(b["ci_year"], 2016)), b.filter(pc.not_equal(b["ci_year"], 2016)))


def _events(seconds, start_id):
    # Made-up bookings at given event times: one hotel, one-night stays.
    n = len(seconds)
    return pa.table({
        "id": pa.array(range(start_id, start_id + n), pa.int64()),
        "date_time": pa.array([dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in seconds],
                              pa.timestamp("us", tz="UTC")),
        "hotel_id": pa.array([1] * n, pa.int64()),
        "srch_ci": pa.array(["2016-03-05"] * n), "srch_co": pa.array(["2016-03-06"] * n),
        "lag_day": pa.array([None] * n, pa.string()), "diff": pa.array([None] * n, pa.int32()),
        "value": pa.array([None] * n, pa.string()), "ci_year": pa.array([2016] * n, pa.int32()),
    })


def test_stream_schema_taken_from_files_present(spark, sf0001, tmp_folder):
    from staylens.sources import stream_schema_from_files
    first, _ = _split_bookings(sf0001)
    landing = f"{tmp_folder}/bookings"
    _land(first, landing, "a.parquet")
    schema = stream_schema_from_files(spark, landing)
    assert schema.fieldNames() == BOOKINGS.fieldNames()
    stream = spark.readStream.schema(schema).parquet(landing)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_folder}/ck")
         .trigger(availableNow=True).start(f"{tmp_folder}/out"))
    q.awaitTermination()
    assert spark.read.parquet(f"{tmp_folder}/out").count() == first.num_rows


def test_stateful_streams_use_disk_backed_state(spark):
    from staylens.session import ROCKSDB_STATE, use_disk_backed_state
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        use_disk_backed_state(spark)
        assert spark.conf.get(key) == ROCKSDB_STATE
        # A provider the session names itself is left alone.
        spark.conf.set(key, "com.example.CustomStateStoreProvider")
        use_disk_backed_state(spark)
        assert spark.conf.get(key) == "com.example.CustomStateStoreProvider"
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _run(start, *args, **options):
    start(*args, available_now=True, **options).awaitTermination()


def _interrupted(checkpoint: str, target: str) -> str:
    """A copy of a checkpoint as a stop just before its last commit leaves it."""
    shutil.copytree(checkpoint, target, ignore=lambda folder, names: (
        [n for n in names if n != "metadata"] if folder.endswith("/commits") else []))
    return target


def test_static_enrichment_of_weather_too_large_to_broadcast(spark, sf0001):
    t = Tables(sf0001)
    stream = stream_bookings(spark, sf0001, "bookings.parquet")
    small = t.weather(spark).select("hotel_id", "wthr_date")
    joined = join_dimension(stream, small, "hotel_id", max_broadcast_rows=0)
    query = joined.writeStream.format("memory").queryName("joined").trigger(availableNow=True).start()
    query.awaitTermination()
    expected = t.bookings(spark).join(small, "hotel_id").select(*joined.columns)
    assert rows_of(spark.table("joined")) == rows_of(expected)


def count_stays_of(spark, tables, landing, files):
    bookings = spark.read.schema(BOOKINGS).parquet(*[f"{landing}/{i}.parquet" for i in range(files)])
    return enrich(bookings, tables.weather(spark)).groupBy("hotel_id", "stay_type").count()
