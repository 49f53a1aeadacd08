"""Audit views over raw tables: pending rows, per-load summaries, repeated files, row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_applied_batch(history: DataFrame) -> int | None:
    """Largest batch id already applied to a history (one scalar, computed by Spark)."""
    return history.agg(F.max("batch_id").alias("m")).first()["m"]


def pending_rows(raw: DataFrame, last_applied: int | None) -> DataFrame:
    """Raw rows of loads newer than ``last_applied`` (all rows when it is None).

    Reading is side-effect free: nothing is marked consumed, so a later
    consumer sees the same rows. On a raw table partitioned by ``batch_id``
    the filter prunes whole partitions.
    """
    if last_applied is None:
        return raw
    return raw.where(F.col("batch_id") > F.lit(last_applied))


def travel_load_audit(raw: DataFrame) -> DataFrame:
    """One row per load, newest first: time, rows, files, persons, NULL-key rows."""
    return (
        raw.groupBy("batch_id")
        .agg(
            F.min("insert_ts").alias("load_ts"),
            F.count("*").alias("rows"),
            F.count_distinct("source_filename").alias("files"),
            F.count_distinct("person_id").alias("persons"),
            F.count_if(F.col("person_id").isNull()).alias("null_keys"),
        )
        .orderBy(F.col("batch_id").desc())
    )


def duplicate_loads(raw: DataFrame) -> DataFrame:
    """Source files loaded by more than one load.

    Pre-aggregates per (file, load) so the second grouping sees one row per
    load of a file, whatever the file's row count.
    """
    per_load = raw.groupBy("source_filename", "batch_id").agg(F.count("*").alias("n"))
    return (
        per_load.groupBy("source_filename")
        .agg(
            F.count("*").alias("loads"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("loads") >= 2)
        .where(F.col("source_filename").isNotNull())
    )


def surrogate_keys(raw: DataFrame, previous_max: int = 0, out: str = "row_number") -> DataFrame:
    """Unique 64-bit numbers above ``previous_max`` that increase with ``batch_id``.

    Every (task partition, load) pair reserves a block as
    wide as its span of ``monotonically_increasing_id`` values. Loads follow each
    other by their total width, blocks of a load by partition, and a row's
    number is its block start plus its offset in the block. Numbers within a
    load are unordered and may leave gaps. The input must be read
    deterministically (a file scan is: a recomputed task sees the same rows in
    the same order); for any other input, checkpoint it first.
    """
    d = raw.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    blocks = d.groupBy("batch_id", "_pid").agg(F.min("_mid").alias("_lo"), F.max("_mid").alias("_hi"))
    blocks = blocks.withColumn("_width", F.col("_hi") - F.col("_lo") + 1)
    before = lambda w: F.coalesce(F.sum("_width").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row a load here, so a single task sums them; the blocks of each load are summed apart.
    loads = blocks.groupBy("batch_id").agg(F.sum("_width").alias("_width")).select(
        F.col("batch_id").alias("_load"), before(Window.orderBy(F.col("batch_id").asc_nulls_first())).alias("_start"))
    blocks = blocks.withColumn("_within", before(Window.partitionBy("batch_id").orderBy("_pid"))).join(
        loads, F.col("batch_id").eqNullSafe(F.col("_load"))).withColumn("_base", F.lit(previous_max + 1) + F.col("_start") + F.col("_within"))
    blocks = blocks.select(F.col("batch_id").alias("_b"), F.col("_pid").alias("_p"), "_lo", "_base")
    return (
        d.join(blocks, on=[d["batch_id"].eqNullSafe(F.col("_b")), d["_pid"] == F.col("_p")], how="inner")
        .select(*raw.columns, (F.col("_base") + F.col("_mid") - F.col("_lo")).alias(out))
    )
