"""Type 2 travel history: versions with load-time validity.

Validity is load time, not travel time: a version starts at its load and ends
on the load date of the person's next version. Every loaded row becomes a
version (no change detection), so rows of one load end on that load's own
date except the person's last one (zero-length versions are kept). Rows with
a NULL person id never match anything; they chain only within their own load.

Applying loads one at a time in batch order has a closed form, which the
operators here compute in one pass:

* a raw row's end date is the load date of the next raw row of its chain,
  ordered by batch id and then the version order, or the open sentinel;
* an open history row of a person with raw rows ends on the date of the
  person's earliest load; all other history rows are unchanged.

:func:`apply_loads` therefore gives the same table whether it is handed one
load or all pending loads at once (tested against a batch-by-batch fold).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.history import (
    TRAVEL_FIELDS,
    TRAVEL_HISTORY_COLUMNS,
    TRAVEL_OPEN_END,
    TRAVEL_VERSION_ORDER,
)
from strata.operators.sequence import lead_in_chain

def _is_open(end_dt: Column, open_end: dt.date) -> Column:
    return F.coalesce(end_dt == F.lit(open_end), F.lit(False))


def first_load_dates(raw: DataFrame) -> DataFrame:
    """Per non-NULL person: date of the earliest load and the smallest batch id."""
    return (
        raw.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.to_date(F.min("insert_ts")).alias("first_load_date"),
            F.min("batch_id").alias("first_batch_id"),
        )
    )


def batch_key_split(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Raw rows labelled ``known`` (person already in history) or ``new``."""
    known = history.where(F.col("person_id").isNotNull()).select("person_id").distinct().withColumn("_known", F.lit(True))
    # Adaptive execution splits the rows of a person who holds a large share of them.
    return (
        raw.join(known, "person_id", "left")
        .withColumn("kind", F.when(F.col("_known"), F.lit("known")).otherwise(F.lit("new")))
        .select(*raw.columns, "kind")
    )


def open_versions(history: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """History rows whose end date is the open sentinel."""
    return history.where(F.col("end_dt") == F.lit(open_end))


def closing_updates(history: DataFrame, raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Open history rows of persons in the raw loads, with the end date they receive."""
    first = first_load_dates(raw).select("person_id", F.col("first_load_date").alias("new_end_dt"))
    return (
        open_versions(history, open_end)
        .where(F.col("person_id").isNotNull())
        .join(first, on="person_id", how="inner")
        .select("person_id", "flight_id", "travel_date", "vendor_ts", "batch_id", "new_end_dt")
    )


def chain_end_dates(rows: DataFrame, ts_col: str, open_end: dt.date = TRAVEL_OPEN_END, out: str = "end_dt") -> DataFrame:
    """End date of each version: load date of the next one in its chain, else ``open_end``.

    The chain of a non-NULL person holds all their rows; NULL-person rows chain
    per batch. Order: batch id, travel date (NULL first), then the remaining
    version columns.
    """
    pid = F.col("person_id")
    chain = {
        "_c_pid": F.coalesce(pid, F.lit("")),
        "_c_null": pid.isNull(),
        "_c_batch": F.when(pid.isNull(), F.col("batch_id")).otherwise(F.lit(-1)),
    }
    order = [F.col(c).asc_nulls_first() for c in ("batch_id", *TRAVEL_VERSION_ORDER, ts_col)]
    with_next = lead_in_chain(rows, chain, order, F.to_date(F.col(ts_col)), "_next_load_date")
    return with_next.withColumn(out, F.coalesce(F.col("_next_load_date"), F.lit(open_end))).drop("_next_load_date")


def versions_from_raw(raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Every raw row as a history version with its chained end date."""
    base = raw.select(*TRAVEL_FIELDS, "source_filename", F.col("insert_ts").alias("vendor_ts"), "batch_id")
    return chain_end_dates(base, "vendor_ts", open_end).select(*TRAVEL_HISTORY_COLUMNS)


def apply_loads(history: DataFrame, raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """History after applying the raw loads in batch order (see module docstring).

    ``raw`` must hold only loads newer than every load already in ``history``.
    """
    is_open_known = _is_open(F.col("end_dt"), open_end) & F.col("person_id").isNotNull()
    untouched = history.where(~is_open_known).select(*TRAVEL_HISTORY_COLUMNS)
    first = first_load_dates(raw).select("person_id", "first_load_date")
    reclosed = (
        history.where(is_open_known)
        .join(first, on="person_id", how="left")
        .withColumn("end_dt", F.coalesce(F.col("first_load_date"), F.col("end_dt")))
        .select(*TRAVEL_HISTORY_COLUMNS)
    )
    return untouched.unionByName(reclosed).unionByName(versions_from_raw(raw, open_end))


def rebuild(raw: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """History rebuilt from every retained raw row in one pass (empty starting history)."""
    return versions_from_raw(raw, open_end)


def repair(history: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """The history with every end date set anew from the versions themselves; the old end dates don't matter."""
    return chain_end_dates(history.drop("end_dt"), "vendor_ts", open_end).select(*TRAVEL_HISTORY_COLUMNS)


def compact(history: DataFrame) -> DataFrame:
    """Periods (``valid_from``, and ``valid_to`` as the day after) in which a person's data stayed the same.

    Versions with equal data whose periods overlap, adjoin or repeat become one period; a day without
    any parts two periods. Versions that end on the day they start leave no trace, and rows without a
    person are left out. Versions are first reduced to one per data and start day, so no window holds
    more rows than there are days.
    """
    days = (history.where(F.col("person_id").isNotNull()).withColumn("valid_from", F.to_date("vendor_ts"))
            .where(F.col("valid_from") < F.col("end_dt"))
            .groupBy(*TRAVEL_FIELDS, "valid_from").agg(F.max("end_dt").alias("valid_to")))
    by_start = Window.partitionBy(*TRAVEL_FIELDS).orderBy("valid_from")
    reached = F.max("valid_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_starts", F.when(F.col("valid_from") <= reached, 0).otherwise(1))
    return (starts.withColumn("_period", F.sum("_starts").over(by_start)).groupBy(*TRAVEL_FIELDS, "_period")
            .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).drop("_period"))


def first_loads_only(raw: DataFrame) -> DataFrame:
    """Raw rows without those of files that an earlier load had already brought."""
    first = raw.groupBy("source_filename").agg(F.min("batch_id").alias("_first"))
    again = raw.select("source_filename", "batch_id").distinct().join(first, "source_filename").where("batch_id > _first")
    return raw.join(again.select("source_filename", "batch_id"), ["source_filename", "batch_id"], "left_anti").select(raw.columns)


def history_report(history: DataFrame) -> DataFrame:
    """Whole history by person (NULL first), most recent travel first (NULL last)."""
    return history.orderBy(F.col("person_id").asc_nulls_first(), F.col("travel_date").desc_nulls_last())


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: loaded on or before it and ending after it."""
    d = F.lit(day)
    return history.where((F.to_date("vendor_ts") <= d) & (d < F.col("end_dt")))


def version_stats(history: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Per person: versions, open versions, zero-length versions, first and last load time."""
    return (
        history.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("end_dt") == F.lit(open_end)).alias("open_versions"),
            F.count_if(F.col("end_dt") == F.to_date("vendor_ts")).alias("zero_length"),
            F.min("vendor_ts").alias("first_ts"),
            F.max("vendor_ts").alias("last_ts"),
        )
    )
