"""Histories and latest tables for any table: the caller names keys, order, columns and rules.

Loads are numbered; a higher number is a later load. All functions apply any number of loads in one
pass, with the same rows as applying them one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sequence import lead_in_chain


def versioned(history: DataFrame | None, loads: DataFrame, key: str, load: str, load_ts: str, order: Sequence[str],
              open_end: dt.date = dt.date(9999, 12, 31), end: str = "end_dt") -> DataFrame:
    """Type 2 history after ``loads``: every row is a version that ends on the load date of its key's next version.

    ``order`` ranks the versions of a load (NULL first). Rows of loads that ``history`` already holds
    change nothing. Rows without a key are chained within their load. Only the open versions of
    ``history`` are ranked again; closed ones pass through.
    """
    fixed = None
    if history is not None:
        done = history.agg(F.max(load)).first()[0]
        loads = loads if done is None else loads.where(F.col(load) > done)
        still_open = F.coalesce(F.col(end) == F.lit(open_end), F.lit(False)) & F.col(key).isNotNull()
        fixed = history.where(~still_open)
        loads = loads.unionByName(history.where(still_open).drop(end))
    chain = {"_key": F.coalesce(F.col(key).cast("string"), F.lit("")), "_alone": F.when(F.col(key).isNull(), F.col(load)).otherwise(-1)}
    dated = lead_in_chain(loads, chain, [F.col(c).asc_nulls_first() for c in (load, *order)], F.to_date(load_ts), end)
    dated = dated.withColumn(end, F.coalesce(end, F.lit(open_end)))
    return dated if fixed is None else fixed.unionByName(dated)


def last_of_each_load(loads: DataFrame, key: str, load: str, order: Sequence[str]) -> DataFrame:
    """The last row of every key, NULL included, in every load."""
    rest = [c for c in loads.columns if c not in (key, load, *order)]
    picked = loads.groupBy(key, load).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(key, load, "_row.*").select(loads.columns)


def merged(table: DataFrame | None, source: DataFrame, key: str, load: str, compare: Sequence[str], update: Sequence[str],
           null_safe: bool = True) -> DataFrame:
    """Latest table after merging each load of ``source`` in order.

    A row whose key the table lacks is inserted; a NULL key matches nothing and is always inserted. A
    matched row takes the ``update`` columns if any ``compare`` column differs: NULL-safely, or by
    ordinary comparison, where a NULL on either side is no difference. Two source rows of one key
    and load raise an error. The rows of a key, one a load, are folded inside one row.

    The result's ``load`` column is the last load that held the row's key, changed or not. Its highest
    value is the last load merged, so loads up to that one change nothing when they come again.
    """
    columns = [c for c in source.columns if c != load]
    if table is not None:
        done = table.agg(F.max(load)).first()[0]
        source = source if done is None else source.where(F.col(load) > done)
    rows = source.select(key, F.struct(F.col(load).cast("long").alias("load"), F.struct(*columns).alias("new")).alias("step"))
    if table is not None:
        first = table.select(key, F.struct(F.col(load).cast("long").alias("load"), F.struct(*columns).alias("new")).alias("step"))
        rows = first.unionByName(rows)
    inserted = rows.where(F.col(key).isNull()).select("step.new.*", F.col("step.load").alias(load))
    known = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list("step.load")).alias("loads"),
                                                                F.array_sort(F.collect_list("step"), lambda a, b: F.when(a.load < b.load, -1).when(a.load > b.load, 1).otherwise(0)).alias("steps"))
    once = F.when(F.size("loads") == F.size(F.array_distinct("loads")), F.col("steps")).otherwise(
        F.raise_error(F.concat(F.lit(f"two source rows of one load for {key} "), F.col(key).cast("string"))))

    def step(state: Column, row: Column) -> Column:
        differs = F.lit(False)
        for c in compare:
            differs = differs | (~state[c].eqNullSafe(row.new[c]) if null_safe else F.coalesce(state[c] != row.new[c], F.lit(False)))
        return F.when(differs, F.struct(*[(row.new if c in update else state)[c].alias(c) for c in columns])).otherwise(state)

    folded = known.withColumn("steps", once).select(F.aggregate(F.slice("steps", 2, F.greatest(F.size("steps"), F.lit(1))), F.col("steps")[0].new, step).alias("row"),
                                                    F.element_at("steps", -1).load.alias(load))
    return folded.select("row.*", load).unionByName(inserted)


def flagged(history: DataFrame | None, rows: DataFrame, group: str, item: str, tracked: str, run: str, run_date: Column,
            order: Sequence[str], open_end: dt.date = dt.date(9999, 12, 12)) -> DataFrame:
    """Flagged history after the runs of ``rows``, applied one after the other.

    Per run and item the last row by ``order`` and then ``tracked`` counts. It makes a version if the
    item is new or its tracked value differs from the item's version before. New items of a run are
    closed on the run's date, except the group's highest; a group's current versions are closed by
    its next run with a new version. Rows without an item or run are left out.

    ``history`` is an earlier result. Runs up to its highest ``batch_id`` change nothing when they come
    again; neither do later ones that left no version, as their values are the items' own.
    """
    picked = (rows.where(F.col(item).isNotNull() & F.col(run).isNotNull())
              .groupBy(group, item, F.col(run).alias("batch_id")).agg(F.max(F.struct(*order, tracked)).alias("_row"), F.max(run_date).alias("vendor_date")))
    landed = picked.select(group, item, "batch_id", "vendor_date", F.col(f"_row.{tracked}").alias(tracked), F.lit(True).alias("_new"))
    if history is not None:
        done = history.agg(F.max("batch_id")).first()[0]
        landed = landed if done is None else landed.where(F.col("batch_id") > done)
        last = history.groupBy(group, item).agg(F.max(F.struct("batch_id", "vendor_date", tracked)).alias("_row"))
        landed = landed.unionByName(last.select(group, item, "_row.*", F.lit(False).alias("_new")))
    landed = landed.withColumn("_before", F.lag(F.struct(tracked)).over(Window.partitionBy(group, item).orderBy("batch_id")))
    made = landed.where(F.col("_new") & (F.col("_before").isNull() | ~F.col(tracked).eqNullSafe(F.col(f"_before.{tracked}"))))
    runs = made.groupBy(group, "batch_id").agg(F.max("vendor_date").alias("_date"), F.max(F.when(F.col("_before").isNull(), F.col(item))).alias("_top"))
    runs = runs.withColumn("_next", F.lead("_date").over(Window.partitionBy(group).orderBy("batch_id")))
    runs = runs.select(F.col(group).alias("_group"), F.col("batch_id").alias("_run"), "_date", "_top", "_next")
    joined = made.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("batch_id") == F.col("_run")))
    closed = F.when(F.col("_before").isNull() & (F.col(item) != F.col("_top")), F.col("vendor_date")).otherwise(F.col("_next"))
    added = joined.select(group, item, tracked, "vendor_date", F.when(closed.isNull(), "Y").otherwise("N").alias("current_flag"),
                          F.coalesce(closed, F.lit(open_end)).alias("end_date"), "batch_id")
    if history is None:
        return added
    first = runs.groupBy("_group").agg(F.min("_date").alias("_date"))
    current = history.where("current_flag = 'Y'").join(first, F.col(group).eqNullSafe(F.col("_group")), "left")
    ended = current.withColumn("current_flag", F.when(F.col("_date").isNull(), "Y").otherwise("N")).withColumn("end_date", F.coalesce("_date", "end_date"))
    return history.where("current_flag <> 'Y'").unionByName(ended.select(history.columns)).unionByName(added)
