"""Type 1 latest-travel table: one row per person, updated in place.

Each load's *chained feed* -- the person's last row of that load, and the
load's last NULL-person row -- is merged into the table: a matching person has
the six tracked columns set when any differs (null-safely); the name is never
updated, so it stays as first merged; unmatched rows are inserted, and a NULL
person never matches. Merging the loads in batch order has a closed form that
:func:`merge_loads` computes with one aggregation per person (partial
aggregation keeps hot persons cheap) and one join with the target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.history import (
    TRAVEL_FIELDS,
    TRAVEL_LATEST_COLUMNS,
    TRAVEL_OPEN_END,
    TRAVEL_TRACKED,
    TRAVEL_VERSION_ORDER,
    any_differs,
    changed_names,
)

_LAST_FIELDS = ["batch_id"] + TRAVEL_VERSION_ORDER + ["person_id", "insert_ts"]


def _last_row_struct() -> F.Column:
    """Struct ordered like the version order; its max is the last row."""
    return F.struct(*[F.col(c) for c in _LAST_FIELDS])


def chained_feed(raw: DataFrame) -> DataFrame:
    """Per load: each person's last row and the load's last NULL-person row."""
    last = raw.groupBy("batch_id", "person_id").agg(F.max(_last_row_struct()).alias("r"))
    return last.select(
        "batch_id",
        *[F.col(f"r.{c}").alias(c) for c in TRAVEL_FIELDS],
        F.col("r.source_filename").alias("source_filename"),
        F.col("r.insert_ts").alias("vendor_ts"),
    )


def person_summary(raw: DataFrame) -> DataFrame:
    """Per non-NULL person: the last row overall and the name on the last row of the first load."""
    first_struct = F.struct(
        (-F.col("batch_id")).alias("nb"), *[F.col(c) for c in TRAVEL_VERSION_ORDER]
    )
    return (
        raw.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.max(_last_row_struct()).alias("last"), F.max(first_struct).alias("first"))
        .select(
            "person_id",
            F.col("first.person_name").alias("first_name"),
            *[F.col(f"last.{c}").alias(c) for c in ["flight_id", "source", "destination", "travel_date", "source_filename"]],
            F.col("last.insert_ts").alias("vendor_ts"),
        )
    )


def merge_loads(target: DataFrame, raw: DataFrame) -> DataFrame:
    """Latest table after merging every load of ``raw`` in batch order."""
    summary = person_summary(raw)
    t = target.where(F.col("person_id").isNotNull()).select(*TRAVEL_LATEST_COLUMNS, F.lit(True).alias("_tgt"))
    s = summary.select(
        "person_id", "first_name", *[F.col(c).alias(f"s_{c}") for c in TRAVEL_TRACKED], F.lit(True).alias("_src")
    )
    j = t.join(s, on="person_id", how="full_outer")
    in_target = F.coalesce(F.col("_tgt"), F.lit(False))
    has_source = F.coalesce(F.col("_src"), F.lit(False))
    merged = j.select(
        "person_id",
        F.when(in_target, F.col("person_name")).otherwise(F.col("first_name")).alias("person_name"),
        *[F.when(has_source, F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) for c in TRAVEL_TRACKED],
    )
    null_target = target.where(F.col("person_id").isNull()).select(*TRAVEL_LATEST_COLUMNS)
    null_inserts = chained_feed(raw.where(F.col("person_id").isNull())).select(*TRAVEL_LATEST_COLUMNS)
    return merged.unionByName(null_target).unionByName(null_inserts)


def rebuild(raw: DataFrame) -> DataFrame:
    """Latest table merged from every retained raw row into an empty target."""
    summary = person_summary(raw)
    persons = summary.select(
        "person_id", F.col("first_name").alias("person_name"),
        "flight_id", "source", "destination", "travel_date", "source_filename", "vendor_ts",
    )
    nulls = chained_feed(raw.where(F.col("person_id").isNull())).select(*TRAVEL_LATEST_COLUMNS)
    return persons.unionByName(nulls)


def merge_batch(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge one load's feed (``chained_feed`` rows of one batch) into the target.

    Raises ``ValueError`` when the source holds a non-NULL person twice, as a
    row-level merge would.
    """
    dupes = (
        source.where(F.col("person_id").isNotNull()).groupBy("person_id").count().where(F.col("count") > 1).limit(1).collect()
    )
    if dupes:
        raise ValueError(f"merge source holds person {dupes[0]['person_id']!r} more than once")
    src = source.select(*TRAVEL_LATEST_COLUMNS)
    s = src.where(F.col("person_id").isNotNull()).select(
        "person_id", F.col("person_name").alias("s_name"), *[F.col(c).alias(f"s_{c}") for c in TRAVEL_TRACKED],
        F.lit(True).alias("_src"),
    )
    t = target.select(*TRAVEL_LATEST_COLUMNS, F.lit(True).alias("_tgt"))
    j = t.where(F.col("person_id").isNotNull()).join(s, on="person_id", how="full_outer")
    change = any_differs([(F.col(c), F.col(f"s_{c}")) for c in TRAVEL_TRACKED])
    matched = F.col("_tgt") & F.col("_src")
    update = matched & change
    out = j.select(
        "person_id",
        F.when(F.col("_tgt"), F.col("person_name")).otherwise(F.col("s_name")).alias("person_name"),
        *[
            F.when(update | F.col("_tgt").isNull(), F.col(f"s_{c}")).otherwise(F.col(c)).alias(c)
            for c in TRAVEL_TRACKED
        ],
    )
    return (
        out.select(*TRAVEL_LATEST_COLUMNS)
        .unionByName(t.where(F.col("person_id").isNull()).select(*TRAVEL_LATEST_COLUMNS))
        .unionByName(src.where(F.col("person_id").isNull()))
    )


def change_detection(latest: DataFrame, raw: DataFrame) -> DataFrame:
    """For persons in both tables: does their last pending row change a tracked column, and which."""
    last = person_summary(raw).select("person_id", *[F.col(c).alias(f"r_{c}") for c in TRAVEL_TRACKED])
    j = latest.where(F.col("person_id").isNotNull()).join(last, on="person_id", how="inner")
    names = changed_names([(c, F.col(c), F.col(f"r_{c}")) for c in TRAVEL_TRACKED])
    return j.select("person_id", (F.size(names) > 0).alias("changed"), names.alias("changed_columns"))


def frozen_names(latest: DataFrame, history: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Persons whose latest-table name differs from the name on an open history version."""
    end = open_end
    h = history.where(F.col("person_id").isNotNull() & (F.col("end_dt") == F.lit(end))).select(
        "person_id", F.col("person_name").alias("history_name"), F.col("vendor_ts").alias("history_vendor_ts")
    )
    l = latest.where(F.col("person_id").isNotNull()).select("person_id", F.col("person_name").alias("latest_name"))
    return (
        l.join(h, on="person_id", how="inner")
        .where(~F.col("latest_name").eqNullSafe(F.col("history_name")))
        .select("person_id", "latest_name", "history_name", "history_vendor_ts")
    )
