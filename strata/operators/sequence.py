"""Next-row lookups and row numbers along an order, without a task per key.

A plain ``lead(...) OVER (PARTITION BY key ORDER BY ...)`` sends every row of
a key to one task, so a key that holds a third of the data becomes one
enormous task. :func:`lead_in_chain` sorts all rows over the cluster instead:
a key with many rows reaches over several partitions, each row finds its
successor in its own partition, and only the first row of each partition is
carried to the one before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import ensure_checkpoint_dir, written


def lead_in_chain(df: DataFrame, chain: dict[str, Column], order: Sequence[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same chain, NULL for the last row.

    ``chain`` maps helper names to **non-NULL** expressions; the rows of a chain follow each other by
    ``order``, and rows tied on all of it in any order. The input is read and shuffled once, and the
    sorted rows are kept under the shared checkpoint folder.
    """
    rows = df.select("*", *[e.alias(name) for name, e in chain.items()], value.alias("_lead_own"))
    names = list(chain)
    keys = [*map(F.col, names), *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def following(batches):
        part, held, first = TaskContext.get().partitionId(), None, True
        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
                held = rows.slice(len(rows) - 1).to_batches()[0]
                now, after = rows.slice(0, len(rows) - 1), rows.slice(1)
                if len(now):
                    same = reduce(pc.and_, (pc.equal(now[c], after[c]) for c in names))
                    yield from placed(now, pc.if_else(same, after["_lead_own"], None), part, first, False)
                    first = False
        if held:
            yield from placed(pa.Table.from_batches([held]), pa.nulls(1, held["_lead_own"].type), part, first, True)

    def placed(rows, found, part, first, last):
        n = len(rows)
        for name, column in ((out, found), ("_lead_part", pa.array([part] * n, pa.int32())),
                             ("_lead_head", pa.array([first] + [False] * (n - 1))), ("_lead_tail", pa.array([last] * n))):
            rows = rows.append_column(name, column)
        return rows.to_batches()

    kind = rows.schema["_lead_own"].dataType.simpleString()
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    made = written(ordered.mapInArrow(following, ", ".join(
        [*fields, f"`{out}` {kind}", "_lead_part int", "_lead_head boolean", "_lead_tail boolean"])), "next_rows")
    # One row a partition, so these are few.
    heads = made.where("_lead_head").select("_lead_part", F.struct(*names).alias("_chain"), "_lead_own")
    by_part = Window.orderBy("_lead_part")
    heads = heads.select(F.col("_lead_part").alias("_part"), F.lead("_chain").over(by_part).alias("_chain"), F.lead("_lead_own").over(by_part).alias("_carried"))
    carried = F.when(F.col("_lead_tail") & (F.struct(*names) == F.col("_chain")), F.col("_carried"))
    joined = made.join(F.broadcast(heads), F.col("_lead_part") == F.col("_part"), "left")
    return joined.withColumn(out, F.coalesce(out, carried)).select(*df.columns, out)


def ordered_number(df: DataFrame, order: Sequence[str], start: int, out: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order``, which must be unique per row.

    No global window and no single task: only the order columns are sorted
    (range-partitioned, so a burst of equal leading values still spreads over
    many tasks) and checkpointed to the shared checkpoint folder, which fixes
    each row's partition and position. Partition sizes (one row per
    partition) give each partition its offset, and the numbers join back to
    the rows on the order columns.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = df.select(*order).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    keys = keys.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    sizes = keys.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = keys.withColumn("_part", part).join(offsets, on="_part").select(
        *order, (F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias(out)
    )
    return df.join(numbered, on=list(order), how="inner")
