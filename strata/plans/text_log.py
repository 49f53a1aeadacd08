"""An append-only text log with CRLF line endings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_lines(lines: DataFrame, path: str, order_by: str = "fetched_ts") -> None:
    """Append the ``line`` column to the log in ``order_by`` order, over all new files; earlier files are left as they are."""
    (
        lines.repartitionByRange(order_by).sortWithinPartitions(order_by)
        .select("line")
        .write.mode("append")
        .option("lineSep", "\r\n")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Physical lines of the log, split on line feed, without a trailing carriage return."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace("value", r"\r\z", "").alias("value"))
