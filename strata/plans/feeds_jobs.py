"""Jobs over the smaller feeds: model scores, price series and fetched activity records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import feeds
from strata.sources.dataset import read_table
from strata.sources.tables import new_workspace

ROUTE_THRESHOLD = 8.0
SERIES_SYMBOL = "QXHT"
SERIES_METRIC = "close"
SERIES_START = dt.datetime(2024, 3, 1)
SERIES_END = dt.datetime(2024, 3, 30)
SHARES_METRIC = "shares"
SHARES_START = dt.datetime(2024, 1, 1)
SHARES_END = dt.datetime(2024, 4, 1)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def best_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the best non-NULL score and the number of models reported."""
    return feeds.best_score(_t(spark, data_dir, "model_scores"))


BEST_SCORE_SQL = """
SELECT run_id, MAX(score) AS best_score, COUNT(DISTINCT model) AS models FROM model_scores GROUP BY run_id
"""


def threshold_route(spark: SparkSession, data_dir: str, threshold: float = ROUTE_THRESHOLD) -> DataFrame:
    """Per run: accurate when the best score is strictly above ``threshold``, else inaccurate."""
    return feeds.threshold_route(_t(spark, data_dir, "model_scores"), threshold)


THRESHOLD_ROUTE_SQL = """
SELECT run_id, MAX(score) AS best_score,
       CASE WHEN MAX(score) > 8 THEN 'accurate' ELSE 'inaccurate' END AS label
FROM model_scores GROUP BY run_id
"""


def route_summary(spark: SparkSession, data_dir: str, threshold: float = ROUTE_THRESHOLD) -> DataFrame:
    """Runs per day of first score and label, with the label's share of the day's runs."""
    return feeds.route_summary(_t(spark, data_dir, "model_scores"), threshold)


ROUTE_SUMMARY_SQL = """
WITH runs AS (SELECT run_id, CAST(MIN(scored_ts) AS DATE) AS day,
                     CASE WHEN MAX(score) > 8 THEN 'accurate' ELSE 'inaccurate' END AS label
              FROM model_scores GROUP BY run_id)
SELECT day, label, COUNT(*) AS runs,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY day) AS share
FROM runs GROUP BY day, label
"""


def series_range_scan(spark: SparkSession, data_dir: str, symbol: str = SERIES_SYMBOL, metric: str = SERIES_METRIC,
                      start: dt.datetime = SERIES_START, end: dt.datetime = SERIES_END) -> DataFrame:
    """One symbol's ``metric`` rows with ``start <= ts < end``."""
    return feeds.range_scan(_t(spark, data_dir, "price_series"), start, end, metric, [symbol])


SERIES_RANGE_SCAN_SQL = """
SELECT * FROM price_series
WHERE symbol = 'QXHT' AND metric = 'close' AND ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-03-30'
"""


def shares_range_scan(spark: SparkSession, data_dir: str, metric: str = SHARES_METRIC,
                      start: dt.datetime = SHARES_START, end: dt.datetime = SHARES_END) -> DataFrame:
    """Every symbol's ``metric`` rows with ``start <= ts < end``."""
    return feeds.range_scan(_t(spark, data_dir, "price_series"), start, end, metric)


SHARES_RANGE_SCAN_SQL = """
SELECT * FROM price_series WHERE metric = 'shares' AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-04-01'
"""


def activity_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity records; unusable records are written to a quarantine table."""
    log = _t(spark, data_dir, "activity_log")
    feeds.activity_rejects(log).write.parquet(new_workspace(spark, "activity_rejects"))
    return feeds.activity_records(log)


def activity_line_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log line of each activity record whose activity is text."""
    return feeds.activity_lines(_t(spark, data_dir, "activity_log")).select("record_id", "line")


def activity_text_log(spark: SparkSession, data_dir: str, appends: int = 3) -> DataFrame:
    """Append the activity lines to a CRLF text log in several appends and read the log back."""
    from strata.plans.text_log import append_lines, read_lines

    lines = feeds.activity_lines(_t(spark, data_dir, "activity_log"))
    path = new_workspace(spark, "activity_text_log")
    bounds = lines.agg(F.min("fetched_ts").alias("lo"), F.max("fetched_ts").alias("hi")).first()
    if bounds["lo"] is not None:
        step = (bounds["hi"] - bounds["lo"]) / appends
        for i in range(appends):
            lo = bounds["lo"] + step * i
            part = lines.where(F.col("fetched_ts") >= lo)
            if i < appends - 1:
                part = part.where(F.col("fetched_ts") < lo + step)
            append_lines(part, path)
    return read_lines(spark, path)
