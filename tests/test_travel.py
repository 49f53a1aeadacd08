"""Travel history, latest table and their views: SQL statements, hand-worked cases, equivalences."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata_test_helpers import assert_same_rows, rows
from strata.operators import travel_history, travel_latest
from strata.plans import travel_jobs

SQL_CHECKED = [
    ("travel_open_versions", travel_jobs.TRAVEL_OPEN_VERSIONS_SQL),
    ("travel_first_load_dates", travel_jobs.TRAVEL_FIRST_LOAD_DATES_SQL),
    ("travel_batch_key_split", travel_jobs.TRAVEL_BATCH_KEY_SPLIT_SQL),
    ("travel_closing_updates", travel_jobs.TRAVEL_CLOSING_UPDATES_SQL),
    ("travel_pending_changes", travel_jobs.TRAVEL_PENDING_CHANGES_SQL),
    ("travel_history_report", travel_jobs.TRAVEL_HISTORY_REPORT_SQL),
    ("travel_history_as_of", travel_jobs.TRAVEL_HISTORY_AS_OF_SQL),
    ("travel_version_stats", travel_jobs.TRAVEL_VERSION_STATS_SQL),
    ("travel_load_audit", travel_jobs.TRAVEL_LOAD_AUDIT_SQL),
    ("travel_duplicate_loads", travel_jobs.TRAVEL_DUPLICATE_LOADS_SQL),
    ("travel_chained_feed", travel_jobs.TRAVEL_CHAINED_FEED_SQL),
    ("travel_frozen_names", travel_jobs.TRAVEL_FROZEN_NAMES_SQL),
    ("travel_change_detection", travel_jobs.TRAVEL_CHANGE_DETECTION_SQL),
    ("travel_history_apply", travel_jobs.TRAVEL_HISTORY_APPLY_SQL),
    ("travel_history_rebuild", travel_jobs.TRAVEL_HISTORY_REBUILD_SQL),
    ("travel_latest_merge", travel_jobs.TRAVEL_LATEST_MERGE_SQL),
    ("travel_latest_rebuild", travel_jobs.TRAVEL_LATEST_REBUILD_SQL),
    ("travel_layer_validation", travel_jobs.TRAVEL_LAYER_VALIDATION_SQL),
    ("stage_listing", travel_jobs.STAGE_LISTING_SQL),
    ("stage_prefix_match", travel_jobs.STAGE_PREFIX_MATCH_SQL),
    ("archive_processed", travel_jobs.ARCHIVE_PROCESSED_SQL),
    ("stage_preview", travel_jobs.STAGE_PREVIEW_SQL),
    ("csv_reject_report", travel_jobs.CSV_REJECT_REPORT_SQL),
    ("travel_csv_load", travel_jobs.TRAVEL_CSV_LOAD_SQL),
    ("travel_end_to_end", travel_jobs.TRAVEL_END_TO_END_SQL),
    ("travel_reset_reload", travel_jobs.TRAVEL_RESET_RELOAD_SQL),
    ("travel_restart_recovery", travel_jobs.TRAVEL_LATEST_MERGE_SQL),
    ("travel_reject_summary", travel_jobs.TRAVEL_REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(travel_jobs, name)(spark, data_dir), sql, data_dir)


def test_history_report_order(spark, sf_dir):
    got = travel_jobs.travel_history_report(spark, sf_dir).select("person_id", "travel_date").collect()
    keys = [((r[0] is not None, r[0] or ""), -(r[1].toordinal() if r[1] else -10**9)) for r in got]
    assert keys == sorted(keys)


def test_one_batch_at_a_time_equals_one_pass(spark, odd_dir):
    """Folding the loads one by one (per-batch apply and merge) equals the one-pass closed forms."""
    raw = spark.read.parquet(f"{odd_dir}/travel_raw.parquet")
    batches = [r[0] for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()][:6]
    raw = raw.where(F.col("batch_id").isin(batches)).cache()
    history = spark.read.parquet(f"{odd_dir}/travel_history.parquet")
    latest = spark.read.parquet(f"{odd_dir}/travel_latest.parquet")

    folded_h, folded_l = history, latest
    for b in batches:
        one = raw.where(F.col("batch_id") == b)
        folded_h = travel_history.apply_loads(folded_h, one).cache()
        folded_l = travel_latest.merge_batch(folded_l, travel_latest.chained_feed(one)).cache()
    assert rows(folded_h) == rows(travel_history.apply_loads(history, raw))
    assert rows(folded_l) == rows(travel_latest.merge_loads(latest, raw))


def test_restart_recovery_equals_clean_run(spark, sf_dir):
    clean = rows(travel_jobs.travel_latest_merge(spark, sf_dir))
    assert rows(travel_jobs.travel_restart_recovery(spark, sf_dir)) == clean


def test_surrogate_keys_unique_and_increasing_with_load(spark, odd_dir):
    out = travel_jobs.raw_surrogate_keys(spark, odd_dir, previous_max=1000).collect()
    nums = [r["row_number"] for r in out]
    assert len(nums) == len(set(nums)) == spark.read.parquet(f"{odd_dir}/travel_raw.parquet").count()
    assert min(nums) > 1000
    by_batch = {}
    for r in out:
        lo, hi = by_batch.get(r["batch_id"], (r["row_number"], r["row_number"]))
        by_batch[r["batch_id"]] = (min(lo, r["row_number"]), max(hi, r["row_number"]))
    spans = [by_batch[b] for b in sorted(by_batch)]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_create_typed_tables_keeps_rows_and_replaces_on_request(spark, sf_dir):
    from strata.plans import ddl

    out = ddl.create_typed_tables(spark, sf_dir, database="strata_test_targets")
    got = [(r["table_name"], r["position"], r["column_name"], r["data_type"]) for r in out.collect()]
    for name in ddl.TARGET_TABLES:
        src = spark.read.parquet(f"{sf_dir}/{name}.parquet").schema
        assert [(c, t) for n, _, c, t in got if n == name] == [(f.name, f.dataType.simpleString()) for f in src]
    spark.read.parquet(f"{sf_dir}/travel_latest.parquet").limit(3).write.insertInto("strata_test_targets.travel_latest")
    ddl.create_typed_tables(spark, sf_dir, database="strata_test_targets")
    assert spark.table("strata_test_targets.travel_latest").count() == 3
    ddl.create_typed_tables(spark, sf_dir, database="strata_test_targets", replace=True)
    assert spark.table("strata_test_targets.travel_latest").count() == 0
