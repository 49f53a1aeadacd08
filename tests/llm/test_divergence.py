"""Source divergences against a count in plain Python with unbounded integers."""

import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import divergence
from strata.llm.jobs import source_divergence
from strata_test_helpers import rows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_audit(docs, least_docs=3, top=200):
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source, words = lang or "", source or "", TERM.findall(lowered(text or ""))
        groups[lang].add(source)
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    out = Counter()
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        of = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        of[None] = {t: sum(of[s][t] for s in sources) for t in kept}
        share = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept} for s, c in of.items()}
        apart = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            found = {"pair": [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources - {s}],
                     "term": [(-apart(share[s][t], share[None][t]), t.encode()) for t in kept
                              if of[s][t] and share[s][t] > share[None][t]]}
            for part, scores in found.items():
                for rank, (value, item) in enumerate(sorted(scores), 1):
                    if part == "pair" or rank <= top:
                        out[lang, s, part, item.decode(), -value, rank] += 1
    return out


def test_odd_rows(spark):
    docs = [("en", "a", "The cat, the CAT's hat"), ("en", "a", "the hat"), ("en", "b", "The ÜBER cat\x00hat über"),
            ("en", "b", "the the\nthe"), ("en", "empty", None), ("en", "signs", "12 -- 34"), ("fr", "a", "un deux"),
            ("fr", None, ""), (None, "a", "x"), (None, "b", "x"), (None, "b", "x"), ("en", "a", "the hat"),
            ("de", "only", "wort " * 50), ("en", "", " cat \U0001f600 cat")]
    table = spark.createDataFrame(docs, "lang string, source string, text string")
    table = table.selectExpr("*", "1 as term", "2 as shard").repartition(4)
    assert rows(divergence.audit(table, shard_rows=12)) == plain_audit(docs)
    assert rows(divergence.audit(table, top=1, block_bytes=10)) == plain_audit(docs, top=1)
    assert divergence.audit(table.limit(0)).count() == 0


def test_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text").collect()
    assert rows(source_divergence(spark, sf_dir)) == plain_audit([tuple(d) for d in docs])


def test_shares_of_very_large_counts():
    counts, totals = np.array([10**15, 1, 3 * 10**14 + 7]), np.array([10**15, 9 * 10**15, 8 * 10**15 + 1])
    assert divergence.shares(counts, totals).tolist() == [
        1 + 10**9 * c // t for c, t in zip(counts.tolist(), totals.tolist())]
