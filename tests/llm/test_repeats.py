"""Repeat removal against a plain scan of all windows in document order."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from strata.llm.repeats import SLICE_BYTES, block_windows, remove_repeats


def expected(rows, width):
    """Words kept and removed of each (id, text), by the definition."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            if (window := tuple(words[i:i + width])) in seen:
                gone[i:i + width] = [True] * width
            seen.add(window)
        out.append((doc_id, len(words), sum(gone), [w for w, g in zip(words, gone) if not g]))
    return sorted(out, key=str)


def found(df):
    rows = df.select("doc_id", "n_words", "n_removed", "text", "removed").collect()
    for r in rows:
        assert sum(x.words for x in r.removed) == r.n_removed
    return sorted(((r.doc_id, r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows), key=str)


@pytest.mark.parametrize("part_bytes", [40, 10_000])
def test_odd_texts(docs_of, part_bytes):
    rows = [(1, "a b c d e f"), (2, "x b c d e y\n\tb c d e"), (3, None), (4, ""), (5, "a  b c d"), (6, "z " * 50),
            (7, "a b c d e f"), (8, "é b c d é"), (-3, "q c d e"), (None, "c d e f g"), (8, "é b c d é"), (9, " b c d ")]
    docs = docs_of(rows).selectExpr("*", "7 as n_words", "8 as block", "9 as part")
    out = remove_repeats(docs, width=3, part_bytes=part_bytes)
    assert found(out) == expected(rows, 3)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "block", "part", "n_words", "n_removed", "removed"]
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = found(remove_repeats(docs, part_bytes=300_000))
    assert got == expected(rows, 20)
    assert sum(r[2] for r in got) > 1000


def test_blocks_of_several_slices(docs_of):
    """The words are made up; every text repeats some passages of others."""
    draw = random.Random(5)
    passages = [" ".join(f"word{draw.randrange(9000)}" for _ in range(30)) for _ in range(2000)]
    rows = [(i, " ".join(draw.choices(passages, k=i % 20))) for i in range(1200)]
    assert sum(len(t) for _, t in rows) > 2 * SLICE_BYTES
    assert found(remove_repeats(docs_of(rows))) == expected(rows, 20)


def test_a_block_needs_little_more_memory_than_its_hashes():
    """The words are made up."""
    texts = [" ".join(f"word{i * j % 9973}" for j in range(500)).encode() for i in range(2000)]
    table = pa.table({"text": pa.array(texts, pa.binary())})
    tracemalloc.start()
    try:
        hashes, counts = block_windows(table, 20)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [500] * 2000 and len(hashes) == 481 * 2000
    assert most < 4 * hashes.nbytes
