"""Staged CSV lines: parsing against Python's csv module, file round trips, load rules."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from strata_test_helpers import assert_same_rows, rows
from strata.operators import staged_csv
from strata.plans import travel_jobs

ELIGIBLE = re.compile(r"^travel_history.*\.csv(\.gz)?$")


def _lines(data_dir):
    return pq.read_table(f"{data_dir}/travel_lines.parquet").to_pylist()


def _split(text):
    return next(csv.reader([text]))


def _expected_load(data_dir):
    """Valid rows and rejects of the eligible files, computed line by line in Python."""
    lines = _lines(data_dir)
    first_path = {}
    for r in lines:
        name = r["file_path"].rsplit("/", 1)[-1]
        if ELIGIBLE.match(name):
            first_path[name] = min(first_path.get(name, r["file_path"]), r["file_path"])
    chosen = set(first_path.values())
    valid, rejects = Counter(), Counter()
    for r in lines:
        if r["file_path"] not in chosen or r["line_no"] <= 1:
            continue
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if text == "":
            continue
        f = _split(text)
        reason = None
        if len(f) != 6:
            reason = "field_count"
        elif any(len(f[i]) > 10 for i in (0, 2, 3, 4)) or len(f[1]) > 255:
            reason = "too_long"
        elif f[5] != "":
            try:
                ok = dt.date.fromisoformat(f[5]).isoformat() == f[5] and re.fullmatch(r"\d{4}-\d{2}-\d{2}", f[5])
            except ValueError:
                ok = False
            if not ok:
                reason = "bad_date"
        if reason:
            rejects[(r["file_path"], r["line_no"], r["line"], reason)] += 1
        else:
            vals = [v if v != "" else None for v in f]
            vals[5] = vals[5] and dt.date.fromisoformat(vals[5]).isoformat()
            valid[tuple(vals) + (r["file_path"].rsplit("/", 1)[-1],)] += 1
    return valid, rejects


def test_load_matches_python_csv(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        valid, rejects = _expected_load(data_dir)
        lines = spark.read.parquet(f"{data_dir}/travel_lines.parquet")
        parsed = staged_csv.parse(staged_csv.eligible_lines(lines))
        got_valid = rows(staged_csv.valid_rows(parsed, dt.datetime(2024, 10, 1, 2), 100000)
                         .drop("insert_ts", "batch_id"))
        assert got_valid == valid
        assert rows(staged_csv.rejects(parsed)) == rejects


def test_preview_matches_python_csv(spark, sf_dir):
    expected = Counter()
    for r in _lines(sf_dir):
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] <= 1 or text == "":
            continue
        f = _split(text)
        six = [(f[i] if i < len(f) and f[i] != "" else None) for i in range(6)]
        expected[(r["file_path"], r["line_no"], *six, len(f))] += 1
    assert rows(travel_jobs.stage_preview(spark, sf_dir)) == expected


def test_gzip_export_round_trip(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same_rows(travel_jobs.csv_gzip_export(spark, data_dir), travel_jobs.CSV_GZIP_EXPORT_SQL, data_dir)


def test_csv_load_job_records_files_and_quarantine(spark, sf_dir):
    loaded = travel_jobs.travel_csv_load(spark, sf_dir)
    valid, _ = _expected_load(sf_dir)
    assert loaded.count() == sum(valid.values())
    assert {r["batch_id"] for r in loaded.select("batch_id").distinct().collect()} == {100000}


def test_counts_of_a_load_equal_a_full_count(spark, data_root):
    for folder in ("sf0.01", "odd"):
        flow = travel_jobs._flow(spark, f"{data_root}/{folder}", "load_counts_test", seeds=False)
        lines = spark.read.parquet(f"{data_root}/{folder}/travel_lines.parquet")
        for batch in (1, 1, 2):
            flow.load_files(lines, dt.datetime(2024, 10, batch), batch)
        counted = [flow.loaded_files().count(), flow.raw().count(), flow.rejects().count()]
        assert [tuple(r) for r in flow.loads().orderBy("batch_id").collect()] == [
            (1, dt.datetime(2024, 10, 1), *counted), (2, dt.datetime(2024, 10, 2), 0, 0, 0)]
        assert min(counted) > 0
