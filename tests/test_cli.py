"""The command line runs jobs and refuses to overwrite output."""

import pytest
from conftest import rows_of

from staylens.__main__ import main


def test_stream_command_needs_weather_for_enrichment(sf0001, tmp_folder):
    with pytest.raises(SystemExit):
        main(["stream", "static-enrich", "--bookings", sf0001, "--out", f"{tmp_folder}/o",
              "--checkpoint", f"{tmp_folder}/c", "--available-now"])


def test_stream_command_with_options(spark, sf0001, tmp_folder):
    from staylens.schemas import BOOKINGS
    out = f"{tmp_folder}/dedupe"
    assert main(["stream", "dedupe", "--bookings", sf0001, "--glob", "bookings.parquet",
                 "--out", out, "--checkpoint", f"{tmp_folder}/ck",
                 "--available-now"]) == 0
    from staylens.sources import Tables
    assert rows_of(spark.read.schema(BOOKINGS).parquet(out)) == rows_of(Tables(sf0001).bookings(spark).distinct())
