"""Properties of the history operators: empty loads, resends, partitioning, the loader's clock."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from strata_test_helpers import rows
from strata.functions.clock import utc_to_zone, zone_date
from strata.operators import travel_history


def test_partitioning_does_not_change_results(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/travel_raw.parquet")
    history = spark.read.parquet(f"{odd_dir}/travel_history.parquet")
    a = travel_history.apply_loads(history, raw)
    b = travel_history.apply_loads(history.repartition(7), raw.repartition(3, "flight_id"))
    assert rows(a) == rows(b)


def test_loader_clock_dates_late_runs_on_the_next_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 18, 29),), (dt.datetime(2024, 6, 1, 18, 30),)],
                               "ts timestamp_ntz")
    out = df.select(utc_to_zone(F.col("ts")).alias("local"), zone_date(F.col("ts")).alias("d")).collect()
    assert [r["d"] for r in out] == [dt.date(2024, 6, 1), dt.date(2024, 6, 2)]
    assert out[1]["local"] == dt.datetime(2024, 6, 2, 0, 0)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    from strata_test_helpers import assert_same_rows
    from strata.plans import feeds_jobs, posts_jobs, travel_jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(feeds_jobs.series_range_scan(spark, sf_dir), feeds_jobs.SERIES_RANGE_SCAN_SQL, sf_dir)
        assert_same_rows(travel_jobs.travel_csv_load(spark, sf_dir), travel_jobs.TRAVEL_CSV_LOAD_SQL, sf_dir)
        assert_same_rows(posts_jobs.posts_zone_close_dates(spark, sf_dir), posts_jobs.POSTS_ZONE_CLOSE_DATES_SQL,
                         sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_command_line_runs_a_job(spark, sf_dir, capsys):
    from strata.__main__ import jobs, main

    assert "travel_end_to_end" in jobs() and "posts_history_apply" in jobs()
    assert main(["travel_open_versions", sf_dir]) == 0
    assert "travel_open_versions:" in capsys.readouterr().out
