"""BM25 search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm.search import Shard, postings_of, search, terms_of


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(queries, docs, k):
    bags = [(i, Counter(words(t))) for i, t in docs if i is not None and t is not None]
    df, mean = Counter(w for _, bag in bags for w in bag), sum(sum(b.values()) for _, b in bags) / max(1, len(bags))
    out = {}
    for q, text in queries:
        terms = set(words(text))
        scores = []
        for i, bag in bags:
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            score = sum(math.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + norm) for w in terms & bag.keys())
            if score > 0:
                scores.append((-score, i))
        if q is not None and scores:
            out[q] = sorted((round(s, 5), i) for s, i in scores)
    return out


def check(found, wanted, k):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((-r.score, r.doc_id))
    assert got.keys() == wanted.keys()
    for q, hits in got.items():
        assert len(hits) == min(k, len(wanted[q]))
        scores = {}
        for s, i in wanted[q]:
            scores.setdefault(i, s)
        assert all(abs(s - w[0]) < 1e-4 and abs(s - scores[i]) < 1e-4 for (s, i), w in zip(hits, wanted[q]))


@pytest.mark.parametrize("shard_bytes,query_terms", [(200, 2), (24_000_000, 4_000_000)])
def test_odd_texts(docs_of, shard_bytes, query_terms):
    rows = [(1, None), (2, ""), (3, "The cat, the DOG"), (4, "a cat"), (5, "cat cat cat " * 200), (6, "dog"), (7, "dog"), (8, "é bird"), (None, "cat")]
    docs = docs_of(rows).selectExpr("*", "1 as id", "2 as terms", "3 as cell")
    check(search(docs, docs, 3, shard_bytes=shard_bytes, query_terms=query_terms), expected(rows, rows, 3), 3)
    assert search(docs.limit(0), docs).count() == 0
    assert search(docs, docs.limit(0)).count() == 0
    assert search(docs.where("doc_id = 6"), docs.union(docs).where("doc_id = 6")).count() == 2


def test_every_twentieth_document_of_a_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    queries = docs.where("doc_id % 20 = 0")
    check(search(queries, docs, shard_bytes=500_000), expected([r for r in rows if r[0] % 20 == 0], rows, 10), 10)


def test_few_documents_are_scored_in_full():
    """The words are made up: common ones in every text, and one rare word in a few."""
    texts = [" ".join(f"common{j}" for j in range(i % 7, 40)).encode() + (b" rare" if i % 400 == 0 else b"") for i in range(4000)]
    shard, finished = Shard(postings_of(np.arange(4000), texts), 37.0), []
    finish = shard.finish
    shard.finish = lambda docs: finished.append(len(docs)) or finish(docs)
    places = np.searchsorted(shard.terms, np.unique(terms_of(texts[0])))
    idf = np.log(1 + (4000 - shard.ends[places] + shard.starts[places] + 0.5) / (shard.ends[places] - shard.starts[places] + 0.5))
    ids, scores = shard.top(places, idf, 5)
    shard.idf[places] = idf
    whole = np.round(finish(np.argsort(shard.ids)), 6)
    assert ids.tolist() == np.lexsort((np.arange(4000), -whole))[:5].tolist()
    assert scores.tolist() == whole[ids].tolist()
    assert sum(finished) < 400


def test_only_the_best_are_scored_twice():
    """The words are made up: texts of very different lengths that share many of them."""
    draw = np.random.default_rng(3)
    texts = [" ".join(f"word{j}" for j in draw.zipf(1.3, 20 + i % 50 * 30) % 3000).encode() for i in range(1000)]
    shard, finished = Shard(postings_of(np.arange(1000), texts), 750.0), []
    finish = shard.finish
    shard.finish = lambda docs: finished.append(len(docs)) or finish(docs)
    for text in texts[::100]:
        places = np.searchsorted(shard.terms, np.unique(terms_of(text)))
        idf = np.log(1 + (1000 - shard.ends[places] + shard.starts[places] + 0.5) / (shard.ends[places] - shard.starts[places] + 0.5))
        ids, scores = shard.top(places, idf, 5)
        shard.idf[places] = idf
        whole = np.round(finish(np.argsort(shard.ids)), 6)
        shard.idf[places] = 0
        assert ids.tolist() == np.lexsort((np.arange(1000), -whole))[:5].tolist()
        assert scores.tolist() == whole[ids].tolist()
    assert sum(finished) <= 60


def test_queries_asked_together_share_common_terms():
    """The words are made up: each of 40 subjects has its own, so none of them is in many documents."""
    draw = np.random.default_rng(5)
    texts = [" ".join(f"subject{i % 40}word{j}" for j in draw.integers(0, 30, 60)).encode() for i in range(2000)]
    shard = Shard(postings_of(np.arange(2000), texts), 60.0)
    terms = [np.searchsorted(shard.terms, np.unique(terms_of(text))) for text in texts[::40]]
    idf = [np.log(1 + (2000 - shard.found[mine] + 0.5) / (shard.found[mine] + 0.5)) for mine in terms]
    shared = shard.shared(terms, idf)
    assert all(len(rare) == 0 for rare, *_ in shared)
    together = [shard.top(*query, 5, 0.0, part) for *query, part in zip(terms, idf, shared)]
    for query, (ids, scores) in zip(zip(terms, idf), together):
        alone = shard.top(*query, 5)
        assert ids.tolist() == alone[0].tolist() and scores.tolist() == alone[1].tolist()
