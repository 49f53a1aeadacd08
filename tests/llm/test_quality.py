"""Quality rules: counts against plain definitions, and what the cutoffs promise."""

import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import quality


def expected(text):
    words, windows = re.findall(r"[^\x20\x09-\x0D]+", text or ""), Counter()
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])] += 1
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_of_whole_table(spark, data_root, folder):
    docs, labels = (spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in ("documents", "labels"))
    texts = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        texts[doc_id] = text
    rows = quality.judge(docs, labels).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert tuple(r)[1:6] == expected(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and not r.failed)


def test_odd_texts_and_learned_rules(spark, docs_of):
    # Made-up labels: texts full of symbols are bad.
    plain, junk = "one two three four five six seven eight nine ten w%d", "a## b## c## d## e## f## g## h## i## j## k%d"
    rows = [(i, (junk if i % 3 == 0 else plain) % i) for i in range(6000)] + [(-1, None), (-2, ""), (None, "x " * 9), (-3, "y z " * 4000)]
    docs = docs_of(rows).selectExpr("*", "1 as stratum", "2 as n_words", "3 as failed")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 6000)] + [(None, 1), (-1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(6000))
    assert not any(got[i].kept for i in (-1, -2, -3, None))
    assert quality.judge(docs.limit(0), labels).count() == 0
    assert all(r.kept for r in quality.judge(docs.where("doc_id >= 0"), labels.limit(0)).collect())


def test_a_few_hundred_labels_are_enough(spark, docs_of):
    # Made-up texts in two made-up languages; every tenth text is bad by its symbols or its capitals.
    plain, junk = "one two three four five six seven eight nine ten w%04d", ["a## b## c## d## e## f## g## h## i## j## k%04d", "AB CD EF GH IJ KL MN OP QR ST %04d"]
    docs = docs_of([(i, (junk[i // 10 % 2] if i % 10 == 0 else plain) % i) for i in range(1200)]).selectExpr("doc_id", "text", "string(doc_id % 3 = 0) as lang")
    for labelled in (range(0, 1200), [i for i in range(1200) if i % 3 or i < 900]):
        labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in labelled], "doc_id long, quality int")
        assert all(r.kept == (r.doc_id % 10 > 0) for r in quality.judge(docs, labels).collect())


def test_combined_cutoffs_keep_their_promise():
    # Made-up counts: the sequence is laid by bad and unlabelled documents and tested on good ones.
    rng, broken, found = np.random.default_rng(3), 0, 0
    draw = lambda n, scale: np.minimum(rng.exponential(scale, (n, len(quality.RULES))).astype(int), quality.STEPS)
    tally = lambda steps: np.array([np.bincount(x, minlength=quality.STEPS + 1) for x in steps.T])
    fresh = draw(100_000, 5)
    for _ in range(200):
        good, bad = draw(400, 5), draw(60, 40)
        order = quality.lenient_to_strict(tally(bad), tally(np.concatenate([draw(600, 5), draw(90, 40)])))
        places = np.array(quality.places_of(order))
        at = [np.bincount(places[np.arange(len(quality.RULES)), x].max(1), minlength=len(order) + 1) for x in (good, bad)]
        cutoff = quality.safe_cutoff(*at, 0.02, 0.05)
        found += cutoff is not None
        broken += cutoff is not None and (places[np.arange(len(quality.RULES)), fresh].max(1) > cutoff).mean() > 0.02
    assert found > 150 and broken <= 18


def test_cutoffs_keep_their_promise():
    rng, broken = np.random.default_rng(2), 0
    for _ in range(300):
        good = np.bincount(np.minimum(rng.exponential(6, 3000).astype(int), 60), minlength=61)
        cutoff = quality.safe_cutoff(good, np.bincount([60], minlength=61) + good[::-1], 0.02, 0.05)
        broken += cutoff is not None and np.exp(-(cutoff + 1) / 6) > 0.02
    assert broken <= 25
    assert abs(quality.chance_of_at_most(2, 10, 0.3) - 0.3827827864) < 1e-9
