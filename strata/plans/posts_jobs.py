"""Posts jobs over a data folder holding the posts tables as Parquet datasets.

Each function takes ``(spark, data_dir)`` and reads ``api_responses``,
``post_payloads`` and ``post_history`` from it as needed. Jobs that write
tables do so in a fresh folder under the shared ``spark.checkpoint.dir``. The
``*_SQL`` constants state the same results in plain SQL over tables
registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.clock import utc_to_zone, zone_date
from strata.functions import jsontext
from strata.operators import posts, responses, validation
from strata.plans.posts import PostsFlow
from strata.sources.dataset import read_table
from strata.sources.tables import TableStore, new_workspace

# Load and run time of the fetched responses landed by these jobs.
FETCH_LOAD_TS = dt.datetime(2024, 7, 1, 0, 0, 0)
LOOKUP_USER = "1"
LOOKUP_EXTRACT = "Latest"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _flow(spark: SparkSession, data_dir: str, job: str) -> PostsFlow:
    return PostsFlow(
        spark, TableStore(spark, new_workspace(spark, job)),
        payload_seed=_t(spark, data_dir, "post_payloads"),
        history_seed=_t(spark, data_dir, "post_history"),
    )


# Elements of the landed arrays, as SQL (shared by several statements below).
_ELEMENTS_SQL = """
elements AS (
  SELECT p.unique_number, p.batch_id, p.insert_ts, i AS position,
         json_extract(p.json_payload, '$[' || i || ']') AS e
  FROM post_payloads p,
       unnest(range(CASE WHEN json_valid(p.json_payload) AND json_type(p.json_payload) = 'ARRAY'
                         THEN CAST(json_array_length(p.json_payload) AS BIGINT) ELSE 0 END)) AS r(i)),
flat AS (
  SELECT unique_number, CAST(position AS INTEGER) AS position, batch_id,
         TRY_CAST(json_extract_string(e, '$.userId') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS post_id,
         json_extract_string(e, '$.body') AS post_message,
         CAST(insert_ts AS DATE) AS vendor_date, e AS source_payload, insert_ts
  FROM elements)
"""


# -- flattening and landing views ----------------------------------------------------------
def posts_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed payloads and write them sorted by user and post within each file."""
    flat = posts.flatten(_t(spark, data_dir, "post_payloads")).drop("insert_ts")
    path = new_workspace(spark, "posts_flatten")
    flat.sortWithinPartitions("user_id", "post_id").write.parquet(path)
    return spark.read.parquet(path)


POSTS_FLATTEN_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT unique_number, position, batch_id, user_id, post_id, post_message, vendor_date,
       CAST(source_payload AS VARCHAR) AS source_payload
FROM flat
"""


def posts_last_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing run and post: the element from the highest raw id, with the landing count."""
    landed = posts.last_landing(posts.flatten(_t(spark, data_dir, "post_payloads")))
    return landed.select("batch_id", "user_id", "post_id", "unique_number", "post_message", "landings")


POSTS_LAST_LANDING_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT batch_id, user_id, post_id, unique_number, post_message, landings FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, user_id, post_id
                               ORDER BY unique_number DESC, position DESC) AS rn,
         COUNT(*) OVER (PARTITION BY batch_id, user_id, post_id) AS landings
  FROM flat WHERE user_id IS NOT NULL AND post_id IS NOT NULL) WHERE rn = 1
"""


def posts_latest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored post: its latest stored message and batch, and its number of versions."""
    return posts.latest_text(_t(spark, data_dir, "post_history"))


POSTS_LATEST_TEXT_SQL = """
SELECT uid AS user_id, pid AS post_id, post_message, batch_id, versions FROM (
  SELECT TRY_CAST(user_id AS BIGINT) AS uid, TRY_CAST(post_id AS BIGINT) AS pid, post_message, batch_id,
         ROW_NUMBER() OVER (PARTITION BY TRY_CAST(user_id AS BIGINT), TRY_CAST(post_id AS BIGINT)
           ORDER BY batch_id DESC, (current_flag = 'Y') DESC NULLS LAST, post_message DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY TRY_CAST(user_id AS BIGINT), TRY_CAST(post_id AS BIGINT)) AS versions
  FROM post_history
  WHERE TRY_CAST(user_id AS BIGINT) IS NOT NULL AND TRY_CAST(post_id AS BIGINT) IS NOT NULL) WHERE rn = 1
"""

_LANDED_LATEST_SQL = f"""
WITH {_ELEMENTS_SQL},
landed AS (
  SELECT user_id, post_id, post_message, unique_number FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, post_id ORDER BY unique_number DESC, position DESC) AS rn
    FROM flat WHERE user_id IS NOT NULL AND post_id IS NOT NULL) WHERE rn = 1),
stored AS ({POSTS_LATEST_TEXT_SQL})
"""


def posts_edited_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts whose message differs from the post's latest stored message."""
    return posts.edited_rows(posts.flatten(_t(spark, data_dir, "post_payloads")), _t(spark, data_dir, "post_history"))


POSTS_EDITED_ROWS_SQL = _LANDED_LATEST_SQL + """
SELECT l.user_id, l.post_id, s.post_message AS old_message, l.post_message AS new_message, l.unique_number
FROM landed l JOIN stored s ON l.user_id = s.user_id AND l.post_id = s.post_id
WHERE l.post_message IS DISTINCT FROM s.post_message
"""


def posts_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed posts never stored, with the highest post id per user flagged current."""
    return posts.new_rows(posts.flatten(_t(spark, data_dir, "post_payloads")), _t(spark, data_dir, "post_history"))


POSTS_NEW_ROWS_SQL = _LANDED_LATEST_SQL + """,
fresh AS (SELECT l.* FROM landed l ANTI JOIN stored s ON l.user_id = s.user_id AND l.post_id = s.post_id)
SELECT user_id, post_id, post_message, unique_number,
       CASE WHEN post_id = MAX(post_id) OVER (PARTITION BY user_id) THEN 'Y' ELSE 'N' END AS current_flag
FROM fresh
"""


def posts_retired_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = FETCH_LOAD_TS) -> DataFrame:
    """Current history rows a single run over all pending landings at ``run_ts`` would retire."""
    flat = posts.flatten(_t(spark, data_dir, "post_payloads"))
    return posts.retired_rows(flat, _t(spark, data_dir, "post_history"), run_ts)


POSTS_RETIRED_ROWS_SQL = _LANDED_LATEST_SQL + """,
affected AS (
  SELECT l.user_id FROM landed l LEFT JOIN stored s ON l.user_id = s.user_id AND l.post_id = s.post_id
  WHERE s.user_id IS NULL OR l.post_message IS DISTINCT FROM s.post_message)
SELECT user_id, post_id, post_message, batch_id, 'N' AS current_flag, DATE '2024-07-01' AS end_date
FROM post_history
WHERE current_flag = 'Y' AND TRY_CAST(user_id AS BIGINT) IN (SELECT user_id FROM affected)
"""


# -- history views -----------------------------------------------------------------------
def posts_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows marked as their user's current activity."""
    return posts.current_rows(_t(spark, data_dir, "post_history"))


POSTS_CURRENT_ROWS_SQL = "SELECT * FROM post_history WHERE current_flag = 'Y'"


def posts_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: stored posts, versions, current rows and the last vendor date."""
    return posts.user_stats(_t(spark, data_dir, "post_history"))


POSTS_USER_STATS_SQL = """
SELECT user_id, COUNT(DISTINCT post_id) AS posts, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE current_flag = 'Y') AS current_rows, MAX(vendor_date) AS last_vendor_date
FROM post_history WHERE user_id IS NOT NULL GROUP BY user_id
"""


def posts_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invariant violations of the flagged history, one row per rule and user."""
    return validation.posts_history(_t(spark, data_dir, "post_history"))


POSTS_HISTORY_VALIDATION_SQL = """
WITH h AS (SELECT * FROM post_history WHERE user_id IS NOT NULL),
u AS (SELECT user_id, COUNT(*) AS n_rows,
             COUNT(*) FILTER (WHERE current_flag = 'Y') AS y_rows,
             COUNT(*) FILTER (WHERE (current_flag = 'Y' AND end_date <> DATE '9999-12-12')
                                 OR (current_flag = 'N' AND end_date = DATE '9999-12-12')) AS mism,
             COUNT(*) FILTER (WHERE current_flag IS NULL OR current_flag NOT IN ('Y', 'N')) AS bad
      FROM h GROUP BY user_id),
d AS (SELECT user_id, SUM(k - 1) AS n FROM (
        SELECT user_id, post_id, post_message, batch_id, COUNT(*) AS k FROM h
        GROUP BY user_id, post_id, post_message, batch_id HAVING COUNT(*) > 1) GROUP BY user_id)
SELECT 'no_current' AS rule, user_id, n_rows AS n FROM u WHERE y_rows = 0
UNION ALL SELECT 'flag_end_mismatch', user_id, mism FROM u WHERE mism > 0
UNION ALL SELECT 'bad_flag', user_id, bad FROM u WHERE bad > 0
UNION ALL SELECT 'duplicate_version', user_id, CAST(n AS BIGINT) FROM d
"""


def posts_lookup(spark: SparkSession, data_dir: str, user_id: str | None = LOOKUP_USER,
                 extract_type: str | None = LOOKUP_EXTRACT) -> DataFrame:
    """Post history rows for one user (and current rows only), current rows first."""
    return posts.lookup(_t(spark, data_dir, "post_history"), user_id, extract_type)


POSTS_LOOKUP_SQL = """
SELECT user_id, post_id, post_message, current_flag FROM post_history
WHERE TRY_CAST(user_id AS BIGINT) = 1 AND current_flag = 'Y' ORDER BY current_flag DESC
"""


def posts_lookup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole lookup as JSON lines records; return the rows with their records."""
    out = posts.export_records(_t(spark, data_dir, "post_history"))
    path = new_workspace(spark, "posts_lookup_export")
    out.select("record").write.text(path)
    return out


def posts_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing run, newest first: payloads, users, first and last landing time, empty payloads."""
    p = _t(spark, data_dir, "post_payloads")
    flat = posts.flatten(p)
    users = flat.where(F.col("user_id").isNotNull()).groupBy("batch_id").agg(F.count_distinct("user_id").alias("users"))
    arr = jsontext.as_array(jsontext.parse(F.col("json_payload")))
    runs = p.groupBy("batch_id").agg(
        F.count("*").alias("payloads"),
        F.min("insert_ts").alias("first_ts"),
        F.max("insert_ts").alias("last_ts"),
        F.count_if(arr.isNull() | (F.size(arr) == 0)).alias("empty_payloads"),
    )
    return (
        runs.join(users, on="batch_id", how="left")
        .select("batch_id", "payloads", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                "first_ts", "last_ts", "empty_payloads")
        .orderBy(F.col("batch_id").desc())
    )


POSTS_LOAD_AUDIT_SQL = f"""
WITH {_ELEMENTS_SQL},
u AS (SELECT batch_id, COUNT(DISTINCT user_id) AS users FROM flat WHERE user_id IS NOT NULL GROUP BY batch_id)
SELECT p.batch_id, COUNT(*) AS payloads, COALESCE(ANY_VALUE(u.users), 0) AS users,
       MIN(p.insert_ts) AS first_ts, MAX(p.insert_ts) AS last_ts,
       COUNT(*) FILTER (WHERE NOT (json_valid(p.json_payload) AND json_type(p.json_payload) = 'ARRAY')
                           OR json_array_length(p.json_payload) = 0) AS empty_payloads
FROM post_payloads p LEFT JOIN u ON p.batch_id = u.batch_id
GROUP BY p.batch_id ORDER BY p.batch_id DESC
"""


def posts_zone_close_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing run: its time on the loader's Asia/Kolkata clock and the closing date."""
    runs = posts.run_times(_t(spark, data_dir, "post_payloads"))
    return runs.select(
        "batch_id", "run_ts",
        utc_to_zone(F.col("run_ts")).alias("local_ts"),
        zone_date(F.col("run_ts")).alias("close_date"),
    )


POSTS_ZONE_CLOSE_DATES_SQL = """
SELECT batch_id, MAX(insert_ts) AS run_ts, MAX(insert_ts) + INTERVAL '5 hours 30 minutes' AS local_ts,
       CAST(MAX(insert_ts) + INTERVAL '5 hours 30 minutes' AS DATE) AS close_date
FROM post_payloads GROUP BY batch_id
"""


# -- responses -------------------------------------------------------------------------
def posts_payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched responses that cannot land, with the reason."""
    return responses.payload_errors(_t(spark, data_dir, "api_responses"))


POSTS_PAYLOAD_ERRORS_SQL = """
SELECT request_id, user_id, status, reason FROM (
  SELECT *, CASE WHEN status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM api_responses) WHERE reason IS NOT NULL
"""


def posts_newline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 bodies with line feeds escaped, and whether each parses before and after."""
    return responses.newline_repair(_t(spark, data_dir, "api_responses"))


POSTS_NEWLINE_REPAIR_SQL = r"""
SELECT request_id, COALESCE(json_valid(body), false) AS valid_before,
       replace(body, chr(10), '\n') AS repaired,
       COALESCE(json_valid(replace(body, chr(10), '\n')), false) AS valid_after
FROM api_responses WHERE status = 200
"""


def posts_fetch_land(spark: SparkSession, data_dir: str, load_ts: dt.datetime = FETCH_LOAD_TS) -> DataFrame:
    """Land the fetched responses into a fresh raw payload table; returns the landed rows."""
    flow = PostsFlow(spark, TableStore(spark, new_workspace(spark, "posts_fetch_land")))
    landed = flow.land(_t(spark, data_dir, "api_responses"), load_ts)
    return landed.select("request_id", "user_id", "unique_number", "json_payload", "insert_ts")


POSTS_FETCH_LAND_SQL = """
SELECT request_id, user_id, ROW_NUMBER() OVER (ORDER BY requested_ts, request_id) AS unique_number,
       body AS json_payload, TIMESTAMP '2024-07-01 00:00:00' AS insert_ts
FROM api_responses WHERE status = 200 AND json_valid(body)
"""


# -- history jobs ------------------------------------------------------------------------
def posts_history_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every pending landing run to the flagged history and return it."""
    return _flow(spark, data_dir, "posts_history_apply").apply_history()


def posts_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the flagged history by one built from scratch out of every landed run."""
    return _flow(spark, data_dir, "posts_history_rebuild").rebuild_history()


def posts_reset_reload(spark: SparkSession, data_dir: str, load_ts: dt.datetime = FETCH_LOAD_TS) -> DataFrame:
    """Empty the raw and history tables and reload everything from the fetched responses as landing run 1."""
    flow = _flow(spark, data_dir, "posts_reset_reload")
    flow.reset()
    flow.land(_t(spark, data_dir, "api_responses"), load_ts, batch_id=1)
    return flow.apply_history()


def posts_end_to_end(spark: SparkSession, data_dir: str, load_ts: dt.datetime = FETCH_LOAD_TS) -> DataFrame:
    """Apply pending runs, land the fetched responses as one more run and apply it."""
    flow = _flow(spark, data_dir, "posts_end_to_end")
    flow.apply_history()
    flow.land(_t(spark, data_dir, "api_responses"), load_ts)
    return flow.apply_history()


def posts_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a history load midway through a run, restart it, and return the final history.

    The first attempt applies the runs before the middle pending run, then
    writes the middle run's rows without committing them, as a stop between
    the write and the commit leaves it. The restart resumes at that run; the
    uncommitted rows are never read.
    """
    flow = _flow(spark, data_dir, "posts_restart_recovery")
    last = flow._applied()
    pending = flow.payloads()
    if last is not None:
        pending = pending.where(F.col("batch_id") > last)
    runs = [r[0] for r in pending.select("batch_id").distinct().orderBy("batch_id").collect()]
    if len(runs) >= 2:
        mid = runs[len(runs) // 2]
        flow.apply_history(through_batch=runs[len(runs) // 2 - 1])
        flow.apply_payloads(pending.where(F.col("batch_id") == mid), mid, stop_after="write")
    return flow.apply_history()


AS_OF_DAY = dt.date(2024, 3, 1)


def posts_history_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The flagged post history as it stood on ``day``: versions stored by then and not yet ended.

    A version counts when its vendor date is on or before the day and its end
    date is after it, so a row retired on the day no longer counts.
    """
    h = _t(spark, data_dir, "post_history")
    d = F.lit(day)
    return h.where((F.to_date("vendor_date") <= d) & (d < F.col("end_date")))


POSTS_HISTORY_AS_OF_SQL = """
SELECT * FROM post_history
WHERE CAST(vendor_date AS DATE) <= DATE '2024-03-01' AND DATE '2024-03-01' < end_date
"""
