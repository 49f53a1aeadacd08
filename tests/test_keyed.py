"""Histories and merges for any table against the rules applied one load at a time in plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strata.operators import keyed
from strata.plans import keyed_jobs

OPEN = dt.date(9999, 12, 31)


def first(value):
    """Sort key that puts None first."""
    return (value is not None, value if value is not None else 0)


def loads_of(rows):
    by_year = defaultdict(list)
    for r in rows:
        if r.o_orderdate is not None:
            by_year[r.o_orderdate.year].append(r)
    for year in sorted(by_year):
        yield year, sorted(by_year[year], key=lambda r: (r.o_orderdate, first(r.o_orderkey)))


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_orders_history(spark, folder):
    chains, out = defaultdict(list), []
    for year, rows in loads_of(spark.read.parquet(f"{folder}/orders.parquet").collect()):
        for r in rows:
            chains[r.o_custkey if r.o_custkey is not None else ("none", year)].append((r.o_orderkey, year))
    for versions in chains.values():
        ends = [dt.date(year + 1, 1, 1) for _, year in versions[1:]] + [OPEN]
        out += [(key, end) for (key, _), end in zip(versions, ends)]
    got = keyed_jobs.orders_history_apply(spark, folder)
    assert sorted((r.o_orderkey, r.end_dt) for r in got.collect()) == sorted(out)
    loads, args = keyed_jobs.order_loads(spark, folder), dict(key="o_custkey", load="batch_id", load_ts="load_ts", order=["o_orderdate", "o_orderkey"])
    part = keyed.versioned(None, loads.where("batch_id < 1995"), **args)
    again = keyed.versioned(keyed.versioned(part, loads, **args), loads, **args)
    assert sorted((r.o_orderkey, r.end_dt) for r in again.collect()) == sorted(out)


def test_orders_latest(spark, folder):
    table, nulls = {}, []
    for year, rows in loads_of(spark.read.parquet(f"{folder}/orders.parquet").collect()):
        ts = dt.datetime(year + 1, 1, 1)
        for key, r in {r.o_custkey: r for r in rows}.items():
            new = [r.o_orderkey, r.o_orderdate, r.o_orderstatus, r.o_orderpriority, ts]
            if key is None:
                nulls.append((None, *new))
            elif key not in table:
                table[key] = new
            elif any(a is not None and b is not None and a != b for a, b in zip(table[key][2:4], new[2:4])):
                table[key] = [new[0], table[key][1], *new[2:]]
    got = [tuple(r) for r in keyed_jobs.orders_latest_merge(spark, folder).collect()]
    assert sorted(got, key=str) == sorted([*nulls, *((k, *v) for k, v in table.items())], key=str)


def test_two_source_rows_of_one_load_are_an_error(spark):
    source = spark.createDataFrame([(1, 1, "a"), (1, 1, "b")], "k int, n int, v string")
    with pytest.raises(PySparkException, match="two source rows"):
        keyed.merged(None, source, "k", "n", ["v"], ["v"]).collect()


def test_order_lines_history(spark, folder):
    runs, history = defaultdict(dict), []
    for r in spark.read.parquet(f"{folder}/lineitem.parquet").collect():
        if r.l_shipdate is not None and r.l_linenumber is not None:
            key, value = (r.l_orderkey, r.l_linenumber), (r.l_shipdate, first(r.l_partkey), r.l_partkey)
            runs[r.l_shipdate.year][key] = max(runs[r.l_shipdate.year].get(key, value), value)
    latest, current = {}, defaultdict(list)
    for year in sorted(runs):
        date, changed = dt.date(year + 1, 1, 1), defaultdict(list)
        for (group, item), (_, _, part) in runs[year].items():
            if (group, item) not in latest or latest[group, item] != part:
                changed[group].append((item, part, (group, item) not in latest))
                latest[group, item] = part
        for group, items in changed.items():
            for row in current.pop(group, []):
                row[4:6] = ["N", date]
            top = max((i for i, _, new in items if new), default=None)
            for item, part, new in items:
                row = [group, item, part, date, "Y", dt.date(9999, 12, 12), year]
                if new and item != top:
                    row[4:6] = ["N", date]
                else:
                    current[group].append(row)
                history.append(row)
    got = [tuple(r) for r in keyed_jobs.order_lines_history_apply(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(map(tuple, history), key=str)


def test_merging_kept_tables_again_changes_nothing(spark):
    """The rows are made up; load 2 holds key 1 unchanged, a row without a key, and a new key."""
    loads = spark.createDataFrame([(1, 1, "a"), (2, 1, "x"), (1, 2, "a"), (None, 2, "n"), (3, 2, "c"), (2, 3, "y")], "k int, n long, v string")
    args = dict(key="k", load="n", compare=["v"], update=["v"])
    values = lambda table: sorted(((r.k, r.v) for r in table.collect()), key=str)
    kept = keyed.merged(None, loads.where("n <= 2"), **args)
    assert values(kept) == [(1, "a"), (2, "x"), (3, "c"), (None, "n")]
    for again in (loads.where("n <= 2"), loads.where("n = 1")):
        assert sorted(map(tuple, keyed.merged(kept, again, **args).collect()), key=str) == sorted(map(tuple, kept.collect()), key=str)
    assert values(keyed.merged(kept, loads, **args)) == values(keyed.merged(None, loads, **args)) == [(1, "a"), (2, "y"), (3, "c"), (None, "n")]


def test_flagged_history_run_by_run(spark):
    """The rows are made up; run 3 holds no change, and one group has no name."""
    rows = spark.createDataFrame(
        [("g", 1, "a", 1), ("g", 2, "b", 1), (None, 1, "q", 1), ("g", 1, "c", 2), ("g", 1, "c", 3), ("h", 7, None, 4), (None, 1, None, 4), ("g", 3, "d", 5), ("g", 2, "b", 5)],
        "g string, i int, v string, run long")
    args = dict(group="g", item="i", tracked="v", run="run", run_date=F.make_date(F.lit(2000) + F.col("run").cast("int"), F.lit(1), F.lit(1)), order=["run"])
    whole = lambda table: sorted(map(tuple, table.collect()), key=str)
    history = keyed.flagged(None, rows.where("run = 1"), **args)
    for run in range(2, 6):
        history = keyed.flagged(history, rows.where(F.col("run") <= run), **args).checkpoint()
        assert whole(keyed.flagged(history, rows.where(F.col("run") == run), **args)) == whole(history)
        assert whole(history) == whole(keyed.flagged(None, rows.where(F.col("run") <= run), **args))
