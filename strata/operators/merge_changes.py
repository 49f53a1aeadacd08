"""Per-load change rows for table formats with row-level MERGE.

Rewriting the history and latest tables for every load costs a full pass over
each. A table format with row-level merge (for example one registered in the
session catalog with ``MERGE INTO`` support) only needs each load's changes:

* history ``close``: the person's open versions get ``end_dt`` = the date of
  the person's first load time in this load
  (``ON t.person_id = s.person_id AND t.end_dt = <open sentinel>``);
* history ``insert``: every raw row of the load as a version, chained within
  the load (the person's last row of the load stays open);
* latest ``update``: persons whose tracked columns change, null-safely,
  against their state before the load (the name is not set);
* latest ``insert``: persons seen for the first time, and every NULL-person
  row the chained feed inserts.

Merging the loads' changes in batch order gives the same tables as
:func:`strata.operators.travel_history.apply_loads` and
:func:`strata.operators.travel_latest.merge_loads`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.history import (
    TRAVEL_FIELDS,
    TRAVEL_LATEST_COLUMNS,
    TRAVEL_OPEN_END,
    TRAVEL_TRACKED,
    any_differs,
)
from strata.operators.travel_history import chain_end_dates
from strata.operators.travel_latest import chained_feed

CHANGE_COLUMNS = ["batch_id", "target", "op"] + TRAVEL_FIELDS + ["source_filename", "vendor_ts", "end_dt"]


def _shape(df: DataFrame, target: str, op) -> DataFrame:
    cols = []
    for c in CHANGE_COLUMNS:
        if c == "target":
            cols.append(F.lit(target).alias("target"))
        elif c == "op":
            cols.append((op if not isinstance(op, str) else F.lit(op)).alias("op"))
        elif c in df.columns:
            cols.append(F.col(c))
        else:
            typ = {"end_dt": "date", "vendor_ts": "timestamp_ntz", "travel_date": "date", "batch_id": "bigint"}.get(c, "string")
            cols.append(F.lit(None).cast(typ).alias(c))
    return df.select(*cols)


def history_changes(raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Close and insert rows for the history, per load."""
    closes = (
        raw.where(F.col("person_id").isNotNull())
        .groupBy("batch_id", "person_id")
        .agg(F.to_date(F.min("insert_ts")).alias("end_dt"))
    )
    inserts = _per_person_in_load(raw, open_end)
    return _shape(closes, "history", "close").unionByName(_shape(inserts, "history", "insert"))


def _per_person_in_load(raw: DataFrame, open_end: dt.date) -> DataFrame:
    """Versions of each load with end dates chained within (person, load)."""
    keyed = raw.select(
        F.concat_ws("\u0001", F.coalesce(F.col("person_id"), F.lit("")), F.col("batch_id").cast("string"),
                    F.col("person_id").isNull().cast("string")).alias("_chain_key"),
        *TRAVEL_FIELDS, "source_filename", F.col("insert_ts").alias("vendor_ts"), "batch_id",
    )
    swapped = keyed.withColumnRenamed("person_id", "_person").withColumnRenamed("_chain_key", "person_id")
    out = chain_end_dates(swapped, "vendor_ts", open_end)
    return out.drop("person_id").withColumnRenamed("_person", "person_id")


def latest_changes(latest: DataFrame, raw: DataFrame) -> DataFrame:
    """Update and insert rows for the latest table, per load."""
    feed = chained_feed(raw)
    persons = feed.where(F.col("person_id").isNotNull())
    w = Window.partitionBy("person_id").orderBy("batch_id")
    prev = F.lag(F.struct(*[F.col(c) for c in TRAVEL_TRACKED]), 1).over(w)
    before = (
        latest.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(F.struct(*[F.col(c) for c in TRAVEL_TRACKED])).alias("_target"))
    )
    seq = persons.withColumn("_prev", prev).join(before, on="person_id", how="left")
    base = F.coalesce(F.col("_prev"), F.col("_target"))
    changed = any_differs([(F.col(c), base[c]) for c in TRAVEL_TRACKED])
    op = F.when(base.isNull(), F.lit("insert")).when(changed, F.lit("update"))
    upserts = seq.withColumn("_op", op).where(F.col("_op").isNotNull())
    nulls = feed.where(F.col("person_id").isNull())
    return _shape(upserts.select(*TRAVEL_LATEST_COLUMNS, "batch_id", "_op"), "latest", F.col("_op")).unionByName(
        _shape(nulls, "latest", "insert")
    )


def all_changes(latest: DataFrame, raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    return history_changes(raw, open_end).unionByName(latest_changes(latest, raw))
