"""Model-score routing, series range reads and activity records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.clock import wall_clock

from strata.functions import jsontext

# Text put before each activity in the activity log.
ACTIVITY_LINE_PREFIX = "Today you will:: "


# -- model scores ---------------------------------------------------------------------
def best_score(scores: DataFrame) -> DataFrame:
    """Per run: largest non-NULL score and number of distinct models reported."""
    return scores.groupBy("run_id").agg(
        F.max("score").alias("best_score"), F.count_distinct("model").alias("models")
    )


def threshold_route(scores: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Per run: ``accurate`` when the best score is strictly above ``threshold``, else ``inaccurate``."""
    best = scores.groupBy("run_id").agg(F.max("score").alias("best_score"))
    label = F.when(F.col("best_score") > F.lit(threshold), F.lit("accurate")).otherwise(F.lit("inaccurate"))
    return best.select("run_id", "best_score", label.alias("label"))


def route_summary(scores: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Runs per (day of first score, label) and the label's share of that day's runs."""
    runs = scores.groupBy("run_id").agg(F.max("score").alias("best"), F.to_date(F.min("scored_ts")).alias("day"))
    label = F.when(F.col("best") > F.lit(threshold), F.lit("accurate")).otherwise(F.lit("inaccurate"))
    per = runs.groupBy("day", label.alias("label")).agg(F.count("*").alias("runs"))
    day_total = F.sum("runs").over(Window.partitionBy("day"))
    return per.select("day", "label", "runs", (F.col("runs") / day_total).cast("double").alias("share"))


# -- series --------------------------------------------------------------------------
def range_scan(series: DataFrame, start: dt.datetime, end: dt.datetime, metric: str,
               symbols: list[str] | None = None) -> DataFrame:
    """Rows of ``metric`` (and ``symbols`` if given) with ``start <= ts < end``; pushed to the scan."""
    cond = (F.col("metric") == F.lit(metric)) & (F.col("ts") >= wall_clock(start)) & (F.col("ts") < wall_clock(end))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(*symbols)
    return series.where(cond)


# -- activity --------------------------------------------------------------------------
def activity_records(log: DataFrame) -> DataFrame:
    """Typed records of status-200 payloads that are objects holding the key ``activity``."""
    v = jsontext.parse(F.col("payload"))
    ok = (F.col("status") == 200) & jsontext.is_object(v) & jsontext.has_key(v, "activity")
    return log.where(ok).select(
        "record_id",
        "fetched_ts",
        jsontext.get_typed(v, "activity", "string").alias("activity"),
        jsontext.get_typed(v, "type", "string").alias("type"),
        jsontext.get_typed(v, "participants", "int").alias("participants"),
        jsontext.get_typed(v, "price", "double").alias("price"),
        jsontext.get_typed(v, "accessibility", "double").alias("accessibility"),
    )


def activity_rejects(log: DataFrame) -> DataFrame:
    """Records that are not usable, with the reason (status or payload)."""
    v = jsontext.parse(F.col("payload"))
    reason = (
        F.when(F.col("status") != 200, F.lit("status"))
        .when(~(jsontext.is_object(v) & jsontext.has_key(v, "activity")), F.lit("payload"))
    )
    return log.select("record_id", "status", reason.alias("reason")).where(F.col("reason").isNotNull())


def activity_lines(log: DataFrame) -> DataFrame:
    """Log line of each record whose activity is text."""
    rec = activity_records(log).where(F.col("activity").isNotNull())
    return rec.select("record_id", F.concat(F.lit(ACTIVITY_LINE_PREFIX), F.col("activity")).alias("line"), "fetched_ts")
