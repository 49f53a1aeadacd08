"""Invariant checks over history tables, one row per failed rule and key."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.history import POSTS_OPEN_END, TRAVEL_OPEN_END, TRAVEL_TRACKED, any_differs
from strata.operators.travel_history import chain_end_dates


def travel_layers(history: DataFrame, latest: DataFrame, open_end: dt.date = TRAVEL_OPEN_END) -> DataFrame:
    """Rules ``open_count``, ``end_chain``, ``latest_missing`` and ``latest_mismatch`` per person."""
    h = history.where(F.col("person_id").isNotNull())
    is_open = F.col("end_dt") == F.lit(open_end)

    per_person = h.groupBy("person_id").agg(F.count_if(is_open).alias("open_rows"))
    open_count = per_person.where(F.col("open_rows") != 1).select(
        F.lit("open_count").alias("rule"), "person_id", F.col("open_rows").cast("bigint").alias("n")
    )

    expected = chain_end_dates(h, "vendor_ts", open_end, out="_expected_end")
    end_chain = (
        expected.where(~F.col("end_dt").eqNullSafe(F.col("_expected_end")))
        .groupBy("person_id")
        .agg(F.count("*").alias("n"))
        .select(F.lit("end_chain").alias("rule"), "person_id", "n")
    )

    l = latest.where(F.col("person_id").isNotNull())
    latest_keys = l.select("person_id").distinct()
    latest_missing = per_person.join(latest_keys, on="person_id", how="left_anti").select(
        F.lit("latest_missing").alias("rule"), "person_id", F.lit(0).cast("bigint").alias("n")
    )

    single_open = (
        h.where(is_open)
        .groupBy("person_id")
        .agg(F.count("*").alias("k"), *[F.first(c, ignorenulls=False).alias(f"h_{c}") for c in TRAVEL_TRACKED])
        .where(F.col("k") == 1)
    )
    mismatch = (
        l.join(single_open, on="person_id", how="inner")
        .where(any_differs([(F.col(c), F.col(f"h_{c}")) for c in TRAVEL_TRACKED]))
        .groupBy("person_id")
        .agg(F.count("*").alias("n"))
        .select(F.lit("latest_mismatch").alias("rule"), "person_id", "n")
    )
    return open_count.unionByName(end_chain).unionByName(latest_missing).unionByName(mismatch)


def compare_layers(layers: dict[str, DataFrame], columns: list[str], load: str, buckets: int = 64) -> DataFrame:
    """Rows that do not occur equally often in all ``layers``, with their number of occurrences in each.

    Rows are compared by ``columns``, exactly and with NULL equal to NULL. Each layer is first summed up
    by load and bucket to digests that don't depend on the order of rows; only the buckets whose digests
    differ are read again and compared row by row. So where few loads are damaged, few rows are shuffled.
    Digests hold 128 bits of hashes beside the number of rows.
    """
    names = list(layers)
    tagged = reduce(DataFrame.unionByName, (
        df.select(*columns, *[F.lit(int(n == name)).cast("long").alias(n) for n in names]) for name, df in layers.items()))
    # Hashed, so that neither a NULL nor the length of the load's name matters.
    tagged = tagged.withColumns({"_load": F.xxhash64(load), "_bucket": F.pmod(F.hash(*columns), F.lit(buckets))})
    halves = {}
    for i, seed in enumerate(("one", "two")):
        whole = F.xxhash64(F.lit(seed), *[x for c in columns for x in (F.col(c), F.col(c).isNull())])
        halves |= {f"_h{2 * i}": whole.bitwiseAND(0xFFFFFFFF), f"_h{2 * i + 1}": F.shiftrightunsigned(whole, 32)}
    sums = tagged.withColumns(halves).groupBy("_load", "_bucket").agg(
        *[F.struct(F.sum(n), *[F.sum(F.col(n) * F.col(h)) for h in halves]).alias(n) for n in names])
    differs = reduce(lambda a, b: a | b, (_values(names[0]) != _values(n) for n in names[1:]))
    damaged = sums.where(differs).select("_load", "_bucket")
    counted = (tagged.join(damaged, ["_load", "_bucket"], "left_semi").groupBy(*columns)
               .agg(*[F.sum(n).alias(n) for n in names]))
    return counted.where(reduce(lambda a, b: a | b, (F.col(names[0]) != F.col(n) for n in names[1:])))


def _values(digest: str):
    """The fields of a digest by place, as their names tell the layer."""
    return F.col(digest).cast("struct<n:bigint,a:bigint,b:bigint,c:bigint,d:bigint>")


def posts_history(history: DataFrame, open_end: dt.date = POSTS_OPEN_END) -> DataFrame:
    """Rules ``no_current``, ``flag_end_mismatch``, ``bad_flag`` and ``duplicate_version`` per user."""
    h = history.where(F.col("user_id").isNotNull())
    flag = F.col("current_flag")
    is_open = F.col("end_date").eqNullSafe(F.lit(open_end))
    mismatch = ((flag == "Y") & ~is_open) | ((flag == "N") & is_open)
    bad = ~F.coalesce(flag.isin("Y", "N"), F.lit(False))
    per_user = h.groupBy("user_id").agg(
        F.count("*").alias("rows"),
        F.count_if(flag == "Y").alias("y_rows"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("mismatch_rows"),
        F.count_if(bad).alias("bad_rows"),
    )
    rules = [
        per_user.where(F.col("y_rows") == 0).select(F.lit("no_current").alias("rule"), "user_id", F.col("rows").alias("n")),
        per_user.where(F.col("mismatch_rows") > 0).select(
            F.lit("flag_end_mismatch").alias("rule"), "user_id", F.col("mismatch_rows").alias("n")
        ),
        per_user.where(F.col("bad_rows") > 0).select(F.lit("bad_flag").alias("rule"), "user_id", F.col("bad_rows").alias("n")),
    ]
    # NULL-safe grouping: groupBy treats NULLs as one value.
    dup = (
        h.groupBy("user_id", "post_id", "post_message", "batch_id")
        .agg(F.count("*").alias("k"))
        .where(F.col("k") > 1)
        .groupBy("user_id")
        .agg(F.sum(F.col("k") - 1).alias("n"))
        .select(F.lit("duplicate_version").alias("rule"), "user_id", F.col("n").cast("bigint").alias("n"))
    )
    out = rules[0]
    for r in rules[1:] + [dup]:
        out = out.unionByName(r)
    return out
