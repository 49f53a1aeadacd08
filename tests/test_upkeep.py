"""Compacted and repaired histories, repeated loads, compared layers, and a posts flow that starts over."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.functions.history import TRAVEL_FIELDS
from strata.operators import travel_history, validation
from strata.plans import posts_jobs, upkeep_jobs
from strata_test_helpers import assert_same_rows, rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", ["travel_history_compact", "travel_history_repair", "travel_repeat_load_undo"])
def test_same_as_sql(spark, folder, name):
    assert_same_rows(getattr(upkeep_jobs, name)(spark, folder), getattr(upkeep_jobs, f"{name.upper()}_SQL"), folder)


def test_repairing_twice_is_repairing_once(spark, folder):
    once = travel_history.repair(spark.read.parquet(f"{folder}/travel_history.parquet"))
    assert rows(travel_history.repair(once)) == rows(once)
    opened = once.where("person_id is not null").groupBy("person_id").agg(F.count_if(F.expr("end_dt = date'9999-12-31'")).alias("n"))
    assert opened.where("n <> 1").count() == 0


def test_a_damaged_layer_is_named(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/travel_raw.parquet").select(*TRAVEL_FIELDS, "source_filename").distinct()
    compare = lambda **layers: validation.compare_layers(layers, raw.columns, load="source_filename")
    assert compare(staged=raw, raw=raw.repartition(7), history=raw.orderBy("flight_id")).count() == 0
    lost, doubled, changed = raw.where("person_id is not null and person_name is not null").orderBy(*raw.columns).limit(3).collect()
    frame = lambda *r: spark.createDataFrame(r, raw.schema)
    new = changed.asDict() | {"person_name": None}
    history = raw.exceptAll(frame(lost, changed)).unionAll(frame(doubled)).unionAll(frame(tuple(new.values())))
    found = {tuple(r)[:7]: tuple(r)[7:] for r in compare(staged=raw, raw=raw, history=history).collect()}
    assert found == {tuple(lost): (1, 1, 0), tuple(doubled): (1, 1, 2), tuple(changed): (1, 1, 0), tuple(new.values()): (0, 0, 1)}


def test_posts_start_over(spark, folder):
    made = posts_jobs.posts_reset_reload(spark, folder)
    per_user = made.groupBy("user_id").agg(F.count_if(F.col("current_flag") == "Y").alias("open"), F.max(F.col("post_id").cast("long")).alias("top"),
                                           F.max(F.when(F.col("current_flag") == "Y", F.col("post_id").cast("long"))).alias("current"))
    assert per_user.where("open <> 1 or top <> current").count() == 0
    assert made.groupBy("user_id", "post_id").count().where("count > 1").count() == 0
    assert made.select("batch_id", "vendor_date").distinct().count() == 1


def test_posts_rebuild_overwrites(spark, sf_dir):
    flow = posts_jobs._flow(spark, sf_dir, "posts_rebuild_test")
    flow.apply_history()
    rebuilt = flow.rebuild_history()
    assert rows(rebuilt) == rows(posts_jobs.posts_history_rebuild(spark, sf_dir))
    assert rebuilt.join(flow.payloads(), "batch_id", "left_anti").count() == 0
    assert rows(flow.apply_history()) == rows(rebuilt)
