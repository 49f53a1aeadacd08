"""Append-only tables consumed as restartable change feeds.

A raw table written one folder per batch is read as a file stream; the
stream checkpoint records which files were delivered, so a restart delivers
nothing twice and a batch appended while the consumer was down is delivered
on its next run. Intervals without new files produce no micro-batch, and
empty micro-batches are skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.plans.posts import PostsFlow
from strata.plans.travel import TravelFlow
from strata.sources.tables import TableStore


def start_feed(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool = False,
    processing_time: str = "5 minutes",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the rows appended under ``source_dir`` to ``on_batch(rows, epoch)``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)

    def each(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        on_batch(batch, epoch)

    writer = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def deliver_to_table(store: TableStore, table: str) -> Callable[[DataFrame, int], None]:
    """Sink appending each micro-batch to ``table`` once: a replayed epoch is skipped."""

    def sink(batch: DataFrame, epoch: int) -> None:
        store.append(table, batch, epoch)

    return sink


def apply_travel_loads(flow: TravelFlow) -> Callable[[DataFrame, int], None]:
    """Sink handing each micro-batch of raw rows to the history load, then the latest merge.

    The rows are committed to the flow's raw table once per load (a replayed
    micro-batch finds its loads committed and adds nothing), and the flow
    applies every load newer than the last one applied.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        for load in sorted(r[0] for r in batch.select("batch_id").distinct().collect()):
            flow.store.append("raw", batch.where(F.col("batch_id") == load), load)
        flow.apply_history()
        flow.merge_latest()

    return sink


def apply_posts_runs(flow: PostsFlow) -> Callable[[DataFrame, int], None]:
    """Sink applying the landing runs of each micro-batch to the flagged history.

    Runs already applied are skipped, so a replayed micro-batch changes
    nothing. Each landing run in the micro-batch is applied as its own run,
    in batch order, so the history does not depend on trigger boundaries.
    """

    def sink(batch: DataFrame, epoch: int) -> None:
        last = flow._applied()
        pending = batch if last is None else batch.where(F.col("batch_id") > last)
        top = pending.agg(F.max("batch_id")).first()[0]
        if top is None:
            return
        flow.apply_payloads(pending, top)

    return sink


def run_available(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None], **kwargs) -> None:
    """Deliver everything appended so far, then stop."""
    start_feed(spark, source_dir, schema, checkpoint, on_batch, available_now=True, **kwargs).awaitTermination()
