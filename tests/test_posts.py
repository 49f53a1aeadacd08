"""Posts: flattening, landing and the flagged history, against SQL and a run-by-run Python fold."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from strata_test_helpers import assert_same_rows, duck, rows
from strata.operators import posts
from strata.plans import posts_jobs

SQL_CHECKED = [
    ("posts_last_landing", posts_jobs.POSTS_LAST_LANDING_SQL),
    ("posts_latest_text", posts_jobs.POSTS_LATEST_TEXT_SQL),
    ("posts_edited_rows", posts_jobs.POSTS_EDITED_ROWS_SQL),
    ("posts_new_rows", posts_jobs.POSTS_NEW_ROWS_SQL),
    ("posts_retired_rows", posts_jobs.POSTS_RETIRED_ROWS_SQL),
    ("posts_current_rows", posts_jobs.POSTS_CURRENT_ROWS_SQL),
    ("posts_user_stats", posts_jobs.POSTS_USER_STATS_SQL),
    ("posts_history_validation", posts_jobs.POSTS_HISTORY_VALIDATION_SQL),
    ("posts_lookup", posts_jobs.POSTS_LOOKUP_SQL),
    ("posts_load_audit", posts_jobs.POSTS_LOAD_AUDIT_SQL),
    ("posts_zone_close_dates", posts_jobs.POSTS_ZONE_CLOSE_DATES_SQL),
    ("posts_payload_errors", posts_jobs.POSTS_PAYLOAD_ERRORS_SQL),
    ("posts_newline_repair", posts_jobs.POSTS_NEWLINE_REPAIR_SQL),
    ("posts_fetch_land", posts_jobs.POSTS_FETCH_LAND_SQL),
    ("posts_history_as_of", posts_jobs.POSTS_HISTORY_AS_OF_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CHECKED, ids=[n for n, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(posts_jobs, name)(spark, data_dir), sql, data_dir)


def _canon(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def _canon_text(text):
    return json.dumps(_canon(json.loads(text)), sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_sql_up_to_json_layout(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = Counter()
    for r in posts_jobs.posts_flatten(spark, data_dir).collect():
        got[tuple(r[:7]) + (_canon_text(r[7]),)] += 1
    _, expected_rows = duck(posts_jobs.POSTS_FLATTEN_SQL, data_dir)
    expected = Counter(tuple(r[:7]) + (_canon_text(r[7]),) for r in expected_rows)
    assert got == expected


# -- a run-by-run Python fold of the history rules ---------------------------------------------
def _as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v)
    return None


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _num(s):
    try:
        return int(s)
    except (TypeError, ValueError):
        return None


def fold_runs(history, payloads, open_end=dt.date(9999, 12, 12)):
    hist = [dict(h) for h in history]
    for b in sorted({p["batch_id"] for p in payloads}):
        run = [p for p in payloads if p["batch_id"] == b]
        t = max(p["insert_ts"] for p in run)
        landed = {}
        for p in run:
            try:
                arr = json.loads(p["json_payload"])
            except ValueError:
                continue
            if not isinstance(arr, list):
                continue
            for pos, e in enumerate(arr):
                if not isinstance(e, dict):
                    uid = pid = None
                else:
                    uid, pid = _as_int(e.get("userId")), _as_int(e.get("id"))
                if uid is None or pid is None:
                    continue
                key = (uid, pid)
                cand = ((p["unique_number"], pos), e.get("body"), e, p["insert_ts"])
                if key not in landed or cand[0] > landed[key][0]:
                    landed[key] = cand
        latest = {}
        for h in hist:
            key = (_num(h["user_id"]), _num(h["post_id"]))
            if None in key:
                continue
            rank = (h["batch_id"], h["current_flag"] == "Y", (h["post_message"] is not None, h["post_message"] or ""))
            if key not in latest or rank > latest[key][0]:
                latest[key] = (rank, h["post_message"])
        edited, new = [], []
        for key, (_, body, e, ins) in landed.items():
            msg = _as_text(body)
            if key not in latest:
                new.append((key, msg, e, ins))
            elif msg != latest[key][1]:
                edited.append((key, msg, e, ins))
        affected = {k[0] for k, *_ in edited} | {k[0] for k, *_ in new}
        for h in hist:
            if h["current_flag"] == "Y" and _num(h["user_id"]) in affected:
                h["current_flag"], h["end_date"] = "N", t.date()

        def row(key, msg, e, ins, flag, end):
            return {"user_id": str(key[0]), "post_id": str(key[1]), "post_message": msg,
                    "vendor_date": dt.datetime.combine(ins.date(), dt.time()), "source_payload": json.dumps(e),
                    "current_flag": flag, "end_date": end, "batch_id": b}

        for key, msg, e, ins in edited:
            hist.append(row(key, msg, e, ins, "Y", open_end))
        by_user = {}
        for item in new:
            by_user.setdefault(item[0][0], []).append(item)
        for items in by_user.values():
            items.sort(key=lambda x: x[0][1])
            for i, (key, msg, e, ins) in enumerate(items):
                if i + 1 < len(items):
                    hist.append(row(key, msg, e, ins, "N", items[i + 1][3].date()))
                else:
                    hist.append(row(key, msg, e, ins, "Y", open_end))
    return hist


def _key(h):
    return (h["user_id"], h["post_id"], h["post_message"], h["vendor_date"], h["current_flag"], h["end_date"],
            h["batch_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_apply_equals_run_by_run_fold(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    history = pq.read_table(f"{data_dir}/post_history.parquet").to_pylist()
    payloads = pq.read_table(f"{data_dir}/post_payloads.parquet").to_pylist()
    expected = Counter(_key(h) for h in fold_runs(history, payloads))
    got = Counter(_key(r.asDict()) for r in posts_jobs.posts_history_apply(spark, data_dir).collect())
    assert got == expected


def test_rebuild_and_restart_equal_clean_runs(spark, sf_dir):
    payloads = pq.read_table(f"{sf_dir}/post_payloads.parquet").to_pylist()
    expected = Counter(_key(h) for h in fold_runs([], payloads))
    assert Counter(_key(r.asDict()) for r in posts_jobs.posts_history_rebuild(spark, sf_dir).collect()) == expected
    clean = rows(posts_jobs.posts_history_apply(spark, sf_dir))
    assert rows(posts_jobs.posts_restart_recovery(spark, sf_dir)) == clean


# -- the hand-worked case ----------------------------------------------------------------------
def _payload(uid, items):
    return json.dumps([{"userId": uid, "id": pid, "body": body} for pid, body in items])


def test_export_records_keep_nulls(spark, data_root):
    out = posts_jobs.posts_lookup_export(spark, f"{data_root}/odd").collect()
    for r in out:
        rec = json.loads(r["record"])
        assert set(rec) == {"USER_ID", "POST_ID", "POST_MESSAGE", "CURRENT_FLAG"}
        assert (rec["USER_ID"], rec["POST_ID"], rec["POST_MESSAGE"], rec["CURRENT_FLAG"]) == tuple(r[:4])


def _valid_json(text):
    try:
        json.loads(text)
        return True
    except (TypeError, ValueError):
        return False


def test_end_to_end_equals_fold_with_landed_run(spark, sf_dir):
    history = pq.read_table(f"{sf_dir}/post_history.parquet").to_pylist()
    payloads = pq.read_table(f"{sf_dir}/post_payloads.parquet").to_pylist()
    responses_ = pq.read_table(f"{sf_dir}/api_responses.parquet").to_pylist()
    top_u = max(p["unique_number"] for p in payloads)
    top_b = max(p["batch_id"] for p in payloads)
    load_ts = dt.datetime(2024, 7, 1)
    landed = [r for r in responses_ if r["status"] == 200 and _valid_json(r["body"])]
    landed.sort(key=lambda r: (r["requested_ts"], r["request_id"]))
    extra = [{"unique_number": top_u + i + 1, "json_payload": r["body"], "insert_ts": load_ts, "batch_id": top_b + 1}
             for i, r in enumerate(landed)]
    expected = Counter(_key(h) for h in fold_runs(history, payloads + extra))
    got = Counter(_key(r.asDict()) for r in posts_jobs.posts_end_to_end(spark, sf_dir).collect())
    assert got == expected


def test_lookup_table_filters_users_in_the_scan(spark, data_root, tmp_path):
    for folder in ("sf0.01", "odd"):
        history = spark.read.parquet(f"{data_root}/{folder}/post_history.parquet")
        posts.write_for_lookup(history, f"{tmp_path}/{folder}")
        table = spark.read.parquet(f"{tmp_path}/{folder}")
        for user in ("1", "0", None):
            assert rows(posts.lookup(table, user, "latest")) == rows(posts.lookup(history, user, "latest"))
        found = posts.lookup(table, "1")
        assert "EqualTo(user_number,1)" in found._jdf.queryExecution().toString()
