"""Near-duplicate groups against a comparison of all pairs, and the sketches behind them."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.components import components
from strata.llm.neardup import between_components, near_duplicates, registers, shingle_set, similarity


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 0.8 * len(x) <= len(y) <= len(x) / 0.8 and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


def test_odd_texts(docs_of):
    rng, base = random.Random(3), [f"w{i}" for i in range(300)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one "), (6, "a b"), (7, "A b"), (8, "b a"), (9, "x " * 500)]
    for i in range(10, 150):  # made-up copies, each with some words changed
        rows.append((i, " ".join(w if rng.random() > rng.choice([0.02, 0.06, 0.1]) else f"n{rng.random()}" for w in base)))
    docs = docs_of(rows).selectExpr("*", "1 as id", "2 as component", "3 as key")
    got = {tuple(r) for r in near_duplicates(docs, shingle=2).collect()}
    assert got == expected(rows, 2)
    assert near_duplicates(docs.limit(0)).count() == 0
    again = near_duplicates(docs_of([*rows[:6], *rows[:6], (None, "one"), (None, "one")])).collect()
    assert len(again) == 14 and sum(r.kept for r in again) == 12


@pytest.mark.parametrize("folder,size", [("sf0.01", 2), ("odd", 5)])
def test_whole_table(spark, data_root, folder, size):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = {tuple(r) for r in near_duplicates(docs, shingle=size).collect()}
    assert got == expected(rows, size)
    assert sum(not r[3] for r in got) > 20


def test_estimate_follows_similarity():
    rng = np.random.default_rng(5)
    for size in (12, 300, 5000):
        errors = []
        for _ in range(60):
            pool = np.unique(rng.integers(0, 2**64, int(size * 1.25), np.uint64))
            a, b = pool[: int(len(pool) * 0.9)], pool[int(len(pool) * 0.1):]
            sketches = [registers(s).astype(np.uint8) for s in (a, b)]
            errors.append(similarity(sketches[0], sketches[1]) - len(np.intersect1d(a, b)) / len(pool))
        assert abs(np.mean(errors)) < 0.06
    assert len(shingle_set(b"a b a b a b", 2)) == 2


def test_small_sets_lose_no_link(spark):
    # Made-up words: each pair of documents has four of five words in common.
    rows = [(2 * i + more, " ".join(f"{i}-{j}" for j in range(4 + more))) for i in range(12_000) for more in (0, 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), shingle=1)
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_a_cloud_under_the_threshold_gives_few_pairs():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**64, 200, np.uint64)
    sets = [np.unique(np.append(pool[:174], rng.integers(0, 2**64, 26, np.uint64))) for _ in range(150)]
    table = pa.table({"id": range(150), "n": [len(s) for s in sets], "component": range(150), "key": [1] * 150, "low": [0] * 150,
                      "high": [0] * 150, "sketch": [registers(s).astype(np.uint8).tobytes() for s in sets]})
    assert 100 < len(between_components(True, 80)(table)) < 150


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (250, 300), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 250: 200, 300: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
