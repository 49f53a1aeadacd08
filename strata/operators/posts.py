"""Flagged post history: flatten landed JSON arrays and apply landing runs.

A post is identified by (user, post), but being *current* is per user: ``Y``
marks a user's latest activity, so a user can hold several ``Y`` rows. For a
landing run at time ``T``:

1. per (user, post) the element from the highest raw id wins;
2. a row is *edited* if its message differs (null-safely) from the post's
   latest stored version, *new* if the pair has no history, else ignored;
3. users with edited or new rows have their ``Y`` rows set to ``N``, ending
   on the date of ``T``;
4. edited rows are appended as ``Y`` with the open sentinel;
5. a user's new rows are chained by numeric post id: ``N`` ending on the next
   new row's vendor date, the last one ``Y`` with the sentinel.

Several runs applied in batch order have a closed form, used by
:func:`apply_runs`: after any run a post's latest stored message equals its
last landed message, so a landing is appended exactly when it differs from
the previous landing of the post (or, for the first, from the stored latest
version). A row appended as ``Y`` in run ``r`` is retired by the user's next
affected run after ``r``. Windows are keyed by (user, post) or by
(user, run), never by user alone, so a hot user does not land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import jsontext
from strata.functions.history import POSTS_HISTORY_COLUMNS, POSTS_OPEN_END, midnight
from strata.operators.sequence import lead_in_chain
from strata.sources.tables import ensure_checkpoint_dir


# -- flattening -------------------------------------------------------------------
def flatten(payloads: DataFrame) -> DataFrame:
    """One typed row per element of each payload that is a JSON array."""
    exploded = payloads.select(
        "unique_number", "batch_id", "insert_ts",
        F.posexplode(jsontext.elements(F.col("json_payload"))).alias("position", "e"),
    )
    return exploded.select(
        "unique_number",
        F.col("position").cast("int").alias("position"),
        "batch_id",
        jsontext.get(F.col("e"), "$.userId", "bigint").alias("user_id"),
        jsontext.get(F.col("e"), "$.id", "bigint").alias("post_id"),
        jsontext.get(F.col("e"), "$.body", "string").alias("post_message"),
        F.to_date("insert_ts").alias("vendor_date"),
        jsontext.to_text(F.col("e")).alias("source_payload"),
        "insert_ts",
    )


def last_landing(flat: DataFrame) -> DataFrame:
    """One row per (run, user, post): highest raw id, then highest position; with landing count."""
    keyed = flat.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    pick = F.struct("unique_number", "position", "post_message", "source_payload", "insert_ts", "vendor_date")
    return keyed.groupBy("batch_id", "user_id", "post_id").agg(
        F.max(pick).alias("w"), F.count("*").alias("landings")
    ).select(
        "batch_id", "user_id", "post_id",
        F.col("w.unique_number").alias("unique_number"),
        F.col("w.position").alias("position"),
        F.col("w.post_message").alias("post_message"),
        F.col("w.source_payload").alias("source_payload"),
        F.col("w.insert_ts").alias("insert_ts"),
        F.col("w.vendor_date").alias("vendor_date"),
        "landings",
    )


def latest_overall(flat: DataFrame) -> DataFrame:
    """Per (user, post), the element from the highest raw id over all runs."""
    keyed = flat.where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    pick = F.struct("unique_number", "position", "post_message")
    return keyed.groupBy("user_id", "post_id").agg(F.max(pick).alias("w")).select(
        "user_id", "post_id",
        F.col("w.post_message").alias("post_message"),
        F.col("w.unique_number").alias("unique_number"),
    )


# -- stored history views ---------------------------------------------------------------
def _numeric_ids(history: DataFrame) -> DataFrame:
    return history.withColumn("_uid", F.col("user_id").try_cast("bigint")).withColumn(
        "_pid", F.col("post_id").try_cast("bigint")
    )


def latest_text(history: DataFrame) -> DataFrame:
    """Per stored post: the message of its highest-batch version (Y first, then greatest text)."""
    h = _numeric_ids(history).where(F.col("_uid").isNotNull() & F.col("_pid").isNotNull())
    pick = F.struct("batch_id", (F.col("current_flag") == "Y").alias("is_y"), "post_message")
    return h.groupBy("_uid", "_pid").agg(F.max(pick).alias("w"), F.count("*").alias("versions")).select(
        F.col("_uid").alias("user_id"),
        F.col("_pid").alias("post_id"),
        F.col("w.post_message").alias("post_message"),
        F.col("w.batch_id").alias("batch_id"),
        "versions",
    )


def edited_rows(flat: DataFrame, history: DataFrame) -> DataFrame:
    """Landed posts whose latest landing differs from the post's latest stored message."""
    landed = latest_overall(flat)
    stored = latest_text(history).select("user_id", "post_id", F.col("post_message").alias("old_message"))
    return (
        landed.join(stored, on=["user_id", "post_id"], how="inner")
        .where(~F.col("post_message").eqNullSafe(F.col("old_message")))
        .select("user_id", "post_id", "old_message", F.col("post_message").alias("new_message"), "unique_number")
    )


def new_rows(flat: DataFrame, history: DataFrame) -> DataFrame:
    """Landed posts never stored; per user the highest post id is flagged Y."""
    landed = latest_overall(flat)
    stored = latest_text(history).select("user_id", "post_id")
    fresh = landed.join(stored, on=["user_id", "post_id"], how="left_anti")
    # The highest new post id per user comes from an aggregate, not a per-user window.
    top = fresh.groupBy("user_id").agg(F.max("post_id").alias("_top"))
    # It joins on user and post, so a user with very many posts is no bottleneck.
    top = top.select("user_id", F.col("_top").alias("post_id"), F.lit("Y").alias("_flag"))
    return fresh.join(top, ["user_id", "post_id"], "left").select(
        "user_id", "post_id", "post_message", "unique_number", F.coalesce("_flag", F.lit("N")).alias("current_flag"),
    )


def retired_rows(flat: DataFrame, history: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Current rows that a single run at ``run_ts`` over all pending landings would retire."""
    affected = edited_rows(flat, history).select("user_id").unionByName(new_rows(flat, history).select("user_id")).distinct()
    h = _numeric_ids(history).where(F.col("current_flag") == "Y")
    return h.join(affected.withColumnRenamed("user_id", "_uid"), on="_uid", how="left_semi").select(
        "user_id", "post_id", "post_message", "batch_id",
        F.lit("N").alias("current_flag"), F.lit(run_ts.date()).alias("end_date"),
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Rows flagged as their user's current activity."""
    return history.where(F.col("current_flag") == "Y")


def user_stats(history: DataFrame) -> DataFrame:
    """Per user: distinct posts, versions, current rows and the last vendor date."""
    return (
        history.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count("*").alias("versions"),
            F.count_if(F.col("current_flag") == "Y").alias("current_rows"),
            F.max("vendor_date").alias("last_vendor_date"),
        )
    )


# -- applying runs ---------------------------------------------------------------------
def run_times(payloads: DataFrame) -> DataFrame:
    """Per landing run: its time T, the latest insert_ts of the run."""
    return payloads.groupBy("batch_id").agg(F.max("insert_ts").alias("run_ts"))


def _as_history(df: DataFrame, flag: Column, end: Column) -> DataFrame:
    return df.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("post_id").cast("string").alias("post_id"),
        "post_message",
        midnight(F.col("insert_ts")).alias("vendor_date"),
        "source_payload",
        flag.alias("current_flag"),
        end.alias("end_date"),
        "batch_id",
    )


def apply_runs(history: DataFrame, payloads: DataFrame, open_end: dt.date = POSTS_OPEN_END,
               times: DataFrame | None = None, stored_latest: DataFrame | None = None) -> DataFrame:
    """History after applying every landing run of ``payloads`` in batch order.

    ``payloads`` must hold only runs newer than those already in ``history``.
    ``times`` (batch_id, run_ts) overrides the run times, which default to
    each run's latest insert_ts. ``stored_latest`` (the :func:`latest_text`
    of the whole stored history) lets ``history`` be just its ``Y`` rows:
    other rows are never changed by a run, and the result then holds the
    given rows (some retired) and the appended versions.
    """
    open_lit = F.lit(open_end)
    landed = last_landing(flatten(payloads))
    times = run_times(payloads) if times is None else times
    latest = latest_text(history) if stored_latest is None else stored_latest
    stored = latest.select("user_id", "post_id", F.col("post_message").alias("_stored"), F.lit(True).alias("_known"))

    w_post = Window.partitionBy("user_id", "post_id").orderBy("batch_id")
    seq = (
        landed.join(stored, on=["user_id", "post_id"], how="left")
        .withColumn("_prev", F.lag(F.struct(F.col("post_message").alias("m")), 1).over(w_post))
        .withColumn("_first", F.col("_prev").isNull())
    )
    is_new = F.col("_first") & F.col("_known").isNull()
    prev_msg = F.when(F.col("_first"), F.col("_stored")).otherwise(F.col("_prev.m"))
    is_edit = ~is_new & ~F.col("post_message").eqNullSafe(prev_msg)
    appended = seq.where(is_new | is_edit).withColumn("_kind", F.when(is_new, F.lit("new")).otherwise(F.lit("edit")))
    # The appended versions feed three branches below; materialise them once in the shared
    # checkpoint folder so the payloads are parsed and flattened a single time.
    ensure_checkpoint_dir(payloads.sparkSession)
    appended = appended.select(
        "user_id", "post_id", "batch_id", "post_message", "source_payload", "insert_ts", "vendor_date", "_kind"
    ).checkpoint(eager=True)

    # Affected (user, run) pairs and, for each, the user's next affected run.
    affected = appended.select("user_id", "batch_id").distinct().join(times, on="batch_id")
    w_user = Window.partitionBy("user_id").orderBy("batch_id")
    affected = affected.select(
        "user_id", "batch_id", "run_ts",
        F.lead("run_ts", 1).over(w_user).alias("_next_run_ts"),
    )

    # Chain of new rows per (user, run) by numeric post id.
    chain = {"_user": F.col("user_id"), "_run": F.col("batch_id"), "_of": F.col("_kind")}
    appended = lead_in_chain(
        appended, chain, [F.col("post_id")], F.col("vendor_date"), "_next_new_vd"
    ).join(affected.select("user_id", "batch_id", "_next_run_ts"), on=["user_id", "batch_id"])
    chained_n = (F.col("_kind") == "new") & F.col("_next_new_vd").isNotNull()
    retired_later = F.col("_next_run_ts").isNotNull()
    flag = F.when(chained_n | retired_later, F.lit("N")).otherwise(F.lit("Y"))
    end = (
        F.when(chained_n, F.col("_next_new_vd"))
        .when(retired_later, F.to_date("_next_run_ts"))
        .otherwise(open_lit)
    )
    new_versions = _as_history(appended, flag, end)

    # Existing Y rows of affected users end at the user's first affected run.
    first_run = affected.groupBy("user_id").agg(F.min("run_ts").alias("_first_run_ts")).withColumnRenamed("user_id", "_uid")
    h = _numeric_ids(history)
    is_y = F.coalesce(F.col("current_flag") == "Y", F.lit(False)) & F.col("_uid").isNotNull()
    kept = h.where(~is_y).select(*POSTS_HISTORY_COLUMNS)
    ys = h.where(is_y).join(first_run, on="_uid", how="left").select(
        "user_id", "post_id", "post_message", "vendor_date", "source_payload",
        F.when(F.col("_first_run_ts").isNotNull(), F.lit("N")).otherwise(F.col("current_flag")).alias("current_flag"),
        F.when(F.col("_first_run_ts").isNotNull(), F.to_date("_first_run_ts")).otherwise(F.col("end_date")).alias("end_date"),
        "batch_id",
    )
    return kept.unionByName(ys).unionByName(new_versions)


def update_latest_text(stored_latest: DataFrame, appended: DataFrame) -> DataFrame:
    """:func:`latest_text` after ``appended`` versions (newer batches) join the history.

    ``versions`` counts the rows per post, old and new.
    """
    new = appended.select(
        F.col("user_id").try_cast("bigint").alias("user_id"), F.col("post_id").try_cast("bigint").alias("post_id"),
        "post_message", "batch_id", F.lit(1).cast("bigint").alias("versions"),
        (F.col("current_flag") == "Y").alias("_y"),
    ).where(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
    old = stored_latest.select("user_id", "post_id", "post_message", "batch_id", "versions", F.lit(False).alias("_y"))
    pick = F.struct("batch_id", "_y", "post_message")
    return old.unionByName(new).groupBy("user_id", "post_id").agg(
        F.max(pick).alias("w"), F.sum("versions").alias("versions")
    ).select("user_id", "post_id", F.col("w.post_message").alias("post_message"), F.col("w.batch_id").alias("batch_id"),
             "versions")


def apply_run(history: DataFrame, payloads: DataFrame, run_ts: dt.datetime | None = None,
              batch_id: int | None = None, open_end: dt.date = POSTS_OPEN_END) -> DataFrame:
    """Apply ``payloads`` as one landing run, whatever batch ids its rows carry.

    Used per micro-batch by the streaming job. ``batch_id`` defaults to the
    largest batch id of the rows and ``run_ts`` to their latest insert_ts.
    """
    agg = payloads.agg(F.max("batch_id").alias("b"), F.max("insert_ts").alias("t")).first()
    b = batch_id if batch_id is not None else agg["b"]
    t = run_ts if run_ts is not None else agg["t"]
    if b is None:
        return history
    p = payloads.withColumn("batch_id", F.lit(b).cast("bigint"))
    times = p.sparkSession.createDataFrame([(int(b), t)], "batch_id bigint, run_ts timestamp_ntz")
    return apply_runs(history, p, open_end, times=times)


# -- lookups ---------------------------------------------------------------------------
def write_for_lookup(history: DataFrame, path: str) -> None:
    """Write ``history`` to a new folder for fast lookups: sorted by the user's number, with a Bloom filter on it.

    :func:`lookup` on the folder's rows then skips files and row groups without the user. A user with very
    many posts is spread over several files.
    """
    numbered = history.withColumn("user_number", F.col("user_id").try_cast("bigint"))
    (numbered.repartitionByRange("user_number", "post_id").sortWithinPartitions("user_number", "post_id")
     .write.option("parquet.bloom.filter.enabled#user_number", "true").parquet(path))


def lookup(history: DataFrame, user_id: str | None = None, extract_type: str | None = None) -> DataFrame:
    """User, post, message and flag, optionally for one user and current rows only; Y first.

    An absent or empty ``user_id`` means all users; any other value must parse
    as an integer (``ValueError`` otherwise). ``extract_type`` equal to
    ``latest`` in any letter case keeps ``Y`` rows; other values are ignored. On a table from
    :func:`write_for_lookup` the scan itself filters by user.
    """
    out = history
    if user_id is not None and str(user_id) != "":
        try:
            uid = int(str(user_id).strip())
        except ValueError as exc:
            raise ValueError(f"user_id must be an integer, got {user_id!r}") from exc
        number = F.col("user_number") if "user_number" in history.columns else F.col("user_id").try_cast("bigint")
        out = out.where(number == F.lit(uid))
    if extract_type is not None and str(extract_type).lower() == "latest":
        out = out.where(F.col("current_flag") == "Y")
    return out.select("user_id", "post_id", "post_message", "current_flag").orderBy(
        F.col("current_flag").desc(), "user_id", "post_id")


def export_records(history: DataFrame) -> DataFrame:
    """Lookup rows with a JSON record keyed by upper-case column names (NULLs kept as null)."""
    rows = lookup(history)
    record = F.to_json(
        F.struct(
            F.col("user_id").alias("USER_ID"),
            F.col("post_id").alias("POST_ID"),
            F.col("post_message").alias("POST_MESSAGE"),
            F.col("current_flag").alias("CURRENT_FLAG"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rows.select("user_id", "post_id", "post_message", "current_flag", record.alias("record"))
