"""Per-load change rows replayed as row-level merges equal the one-pass history and latest tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.functions.history import TRAVEL_HISTORY_COLUMNS, TRAVEL_LATEST_COLUMNS, TRAVEL_TRACKED
from strata.operators import merge_changes, travel_history, travel_latest

OPEN = dt.date(9999, 12, 31)


def _replay(history, latest, changes):
    h = [r.asDict() for r in history.collect()]
    lt = [r.asDict() for r in latest.collect()]
    for b in sorted(r[0] for r in changes.select("batch_id").distinct().collect()):
        c = [r.asDict() for r in changes.where(F.col("batch_id") == b).collect()]
        closes = {r["person_id"]: r["end_dt"] for r in c if r["target"] == "history" and r["op"] == "close"}
        for x in h:
            if x["person_id"] in closes and x["end_dt"] == OPEN:
                x["end_dt"] = closes[x["person_id"]]
        h += [{k: r[k] for k in TRAVEL_HISTORY_COLUMNS} for r in c if r["target"] == "history" and r["op"] == "insert"]
        for r in c:
            if r["target"] == "latest" and r["op"] == "update":
                for x in lt:
                    if x["person_id"] == r["person_id"]:
                        x.update({k: r[k] for k in TRAVEL_TRACKED})
            elif r["target"] == "latest":
                lt.append({k: r[k] for k in TRAVEL_LATEST_COLUMNS})
    return (Counter(tuple(x[k] for k in TRAVEL_HISTORY_COLUMNS) for x in h),
            Counter(tuple(x[k] for k in TRAVEL_LATEST_COLUMNS) for x in lt))


def test_replayed_changes_equal_one_pass(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/travel_raw.parquet")
    history = spark.read.parquet(f"{odd_dir}/travel_history.parquet")
    latest = spark.read.parquet(f"{odd_dir}/travel_latest.parquet")
    got_h, got_l = _replay(history, latest, merge_changes.all_changes(latest, raw).cache())
    assert got_h == Counter(tuple(r) for r in travel_history.apply_loads(history, raw).collect())
    assert got_l == Counter(tuple(r) for r in travel_latest.merge_loads(latest, raw).collect())
