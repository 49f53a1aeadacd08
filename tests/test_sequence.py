"""Skew-safe helpers against brute force: chained next values and dense ordered numbers."""

from __future__ import annotations

import datetime as dt
import random
from hypothesis import strategies as st

from strata.operators.sequence import ordered_number

PERSONS = [None, "P1", "P2", "p1", "P1 "]
DATES = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def _brute_end_dates(rows):
    """End date per row: load date of the next row in (person or NULL-per-batch) order."""
    def chain(r):
        return (r[0] is None, r[0] or "", r[8] if r[0] is None else -1)

    def order(r):
        return (r[8], r[5] is not None, r[5] or dt.date.min, *[(v is not None, v or "") for v in (r[6], r[2], r[1], r[3], r[4])])

    out = []
    groups = {}
    for r in rows:
        groups.setdefault(chain(r), []).append(r)
    for g in groups.values():
        g.sort(key=order)
        for i, r in enumerate(g):
            end = g[i + 1][7].date() if i + 1 < len(g) else dt.date(9999, 12, 31)
            out.append((r[0], r[2], r[8], end))
    return sorted(out, key=repr)


row = st.tuples(
    st.sampled_from(PERSONS), st.sampled_from(["n", "m", None]), st.sampled_from(["F1", "F2", None]),
    st.sampled_from(["A", None]), st.sampled_from(["B"]), st.sampled_from(DATES), st.sampled_from(["f1", "f2"]),
    st.integers(1, 4),
)


def test_ordered_number_is_dense_and_ordered(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 6, 1)
    data = [(i, base + dt.timedelta(minutes=rng.randrange(0, 600))) for i in range(500)]
    df = spark.createDataFrame(data, "request_id bigint, requested_ts timestamp_ntz")
    out = ordered_number(df.repartition(5), ["requested_ts", "request_id"], 100, "n").collect()
    expected = {rid: 101 + k for k, (rid, _) in enumerate(sorted(data, key=lambda x: (x[1], x[0])))}
    assert {r["request_id"]: r["n"] for r in out} == expected
