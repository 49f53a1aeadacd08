"""Packing: ids as the tokenizers library gives them, pieces that tile sequences, few sequences."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import packing
from strata.llm.jobs import packed_documents


def check(rows, texts, capacity):
    reference = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert all(r.length == capacity for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces])
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(by_sequence)


def test_odd_texts(spark, docs_of):
    texts = {1: None, 2: "", 3: "a  b \n\n c<|endoftext|> d", 4: "word " * 900, 5: "x" * 300, 6: "é中\U0001f600  b", None: "no id"}
    docs = docs_of(list(texts.items()))
    for capacity in (8, 64, 2048):
        check(packing.pack(docs, capacity=capacity).collect(), texts, capacity)
    clash = docs.selectExpr("*", "1 as part", "2 as ids", "3 as sequence_id")
    assert packing.pack(clash).count() == packing.pack(docs).count()
    assert packing.pack(docs.limit(0)).count() == 0
    assert packing.pack(docs.union(docs)).count() == 2 * packing.pack(docs).count()


def test_whole_table_is_packed_tightly(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = packing.pack(docs).collect()
    sequences = check(rows, dict(docs.select("doc_id", "text").collect()), 2048)
    assert sequences <= 1.01 * sum(r.length for r in rows) / 2048 + 1
    assert packed_documents(spark, sf_dir).count() == len(rows)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9), st.integers(12, 20))
def test_fullest_matches_every_combination(lengths, room):
    counts = {n: lengths.count(n) for n in lengths}
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums}
    chosen = packing.fullest(counts, sorted(counts), room)
    assert sum(n * k for n, k in chosen) == max(s for s in sums if s <= room)
    used = defaultdict(int)
    for n, k in chosen:
        used[n] += k
    assert all(used[n] <= counts[n] for n in used)
