"""Removal of passages that already occurred earlier in the corpus, word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import hash_words, in_batches, mixed, sliced, words_of

#: Base of the rolling hash (odd, so that it has an inverse modulo 2**64), and that inverse.
BASE = 0xD1342543DE82EF95
UNBASE = pow(BASE, -1, 2**64)
#: Which bytes separate words: space, tab, newline, vertical tab, form feed, carriage return.
SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Stands for a null id when documents are put in order: before all others.
NO_ID = -(2**63)
RESULTS = ("n_words", "n_removed", "removed")
#: Bytes of a block that are worked on, or sent, in one go.
SLICE_BYTES = 1_000_000
#: What a block sends to a range of hashes.
SENT = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary()), ("which", pa.binary())])


def window_hashes(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``width`` words, text after text, and the texts' word counts.

    One running sum of word hashes times powers of the base serves all windows: a window is the
    difference of two sums, divided by the power at its start.
    """
    hashed = [hash_words(words_of(text)) for text in texts]
    counts = np.array([len(h) for h in hashed], np.int64)
    values = np.concatenate([np.zeros(0, np.uint64), *hashed])
    if len(values) < width:
        return np.zeros(0, np.uint64), counts
    values *= np.cumprod(np.full(len(values), BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    unpowers = np.cumprod(np.full(len(values) - width + 1, UNBASE, np.uint64))
    rolled = mixed((sums[width:] - sums[:-width]) * unpowers)
    text_of = np.repeat(np.arange(len(texts)), counts)
    return rolled[text_of[width - 1:] == text_of[: len(text_of) - width + 1]], counts


def slices(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A block in slices of about ``SLICE_BYTES`` of text."""
    text = table.schema.get_field_index("text")
    return (part for batch in table.to_batches() for part in sliced(batch, text, SLICE_BYTES))


def block_windows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`window_hashes` of a whole block; only the hashes themselves are held for more than a slice."""
    hashes, counts = zip(*(window_hashes(part.column("text").to_pylist(), width) for part in slices(table)))
    return np.concatenate(hashes), np.concatenate(counts)


def windows_in(counts: np.ndarray, width: int) -> np.ndarray:
    """How many windows texts of so many words have."""
    return np.maximum(counts - width + 1, 0)


def covered_words(repeated: np.ndarray, counts: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text, which of its words lie in a ``repeated`` window; windows go text after text."""
    windows, at = windows_in(counts, width), np.flatnonzero(repeated)
    starts = at + np.repeat(np.cumsum(counts - windows) - (counts - windows), windows)[at]
    change = np.zeros(counts.sum() + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.split(np.cumsum(change[:-1]) > 0, np.cumsum(counts)[:-1])


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a block by id, nulls first, equal ids by text."""
    return table.sort_by([("order", "ascending"), ("text", "ascending")])


def first_windows(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, where each occurs first, and the bounds of each of ``parts`` hash ranges."""
    distinct, first = np.unique(hashes, return_index=True)
    ranges = (distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    return distinct, first, np.searchsorted(ranges, np.arange(parts + 1, dtype=np.uint64))


def squeeze(ascending: np.ndarray) -> bytes:
    """Ascending unsigned numbers as steps, all first bytes, then all second bytes and so on; the zeros of small steps compress well."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueeze(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def seen_earlier(table: pa.Table) -> pa.Table:
    """Answers what blocks sent to a range of hashes: for each window one bit, whether an earlier document has it."""
    sizes = pc.binary_length(table["hashes"]).to_numpy() // 8
    values = np.concatenate([unsqueeze(x.as_buffer()) for x in table["hashes"]])
    order = np.argsort(values, kind="stable")
    values = values[order]
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    del values
    owners = []
    for ids, which in zip(table["ids"], table["which"]):
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        owners.append(ids[np.frombuffer(which.as_buffer(), np.min_scalar_type(len(ids)))])
    owner = np.concatenate(owners)[order]
    del owners
    later = np.zeros(len(order), bool)
    later[order] = owner != np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(order))))
    bits = [np.packbits(x).tobytes() for x in np.split(later, np.cumsum(sizes)[:-1])]
    return pa.Table.from_arrays([table["block"], table["part"], pa.array(sizes, pa.int64()), pa.array(bits, pa.binary())],
                                ["block", "part", "windows", "later"])


def cut_words(text: bytes, covered: np.ndarray) -> tuple[bytes, list[dict]]:
    """``text`` without its covered words, and the runs of words that went."""
    raw = SEPARATOR[np.frombuffer(text, np.uint8)]
    starts = np.append(np.flatnonzero(~raw & np.append(True, raw[:-1])), len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    kept, at = [], 0
    for begin, end in runs:
        kept.append(text[at:starts[begin]])
        at = starts[end]
    return b"".join([*kept, text[at:]]), [{"first": b, "words": e - b} for b, e in runs]


def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   part_bytes: int = 8_000_000) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same document. Windows
    are judged on the input, so the first occurrence of a passage always stays whole.

    Documents are dealt into blocks of about ``part_bytes`` of text. A block sends the hash of each
    distinct window once to the hash's range, however often the block repeats it, so a passage that
    a third of all documents share costs a row a block. Each range finds the first document of every
    hash and answers the blocks with one bit a window. The blocks then merge repeated windows into
    maximal runs of words and cut those out. Equal 64-bit hashes count as equal windows.

    Returns the columns of ``docs`` with the shortened text, and ``n_words``, ``n_removed`` and
    ``removed`` (first word and number of words of each run); columns of ``docs`` by these three
    names are replaced. Null texts stay null with no words. A null id comes before all others;
    rows with the same id are separate texts in text order. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c != text_col and c not in RESULTS]
    size = docs.agg(F.sum(F.octet_length(text_col) + F.lit(16))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    blocks = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("block"), F.struct(*others).alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("order"), F.col(text_col).cast("binary").alias("text"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = in_order(pa.Table.from_batches(batches).select(["block", "order", "text"]))
        block, order = table["block"][0].as_py(), table["order"].to_numpy()
        hashes, counts = block_windows(table, width)
        del table
        distinct, first, bounds = first_windows(hashes, parts)
        del hashes
        text_of = np.repeat(np.arange(len(counts), dtype=np.int32), windows_in(counts, width))[first]
        del first

        def rows():
            for part, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                if begin < end:
                    ids, which = np.unique(order[text_of[begin:end]], return_inverse=True)
                    yield part, block, squeeze(distinct[begin:end]), ids.tobytes(), which.astype(np.min_scalar_type(len(ids))).tobytes()

        yield from in_batches(rows(), SENT, lambda row: len(row[2]) + len(row[3]) + len(row[4]), SLICE_BYTES)

    def cut(table, answers):
        table, answers = in_order(table), answers.sort_by("part")
        hashes, counts = block_windows(table, width)
        repeated = np.ones(len(hashes), bool)
        first = first_windows(hashes, parts)[1]
        del hashes
        later = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
                 for bits, n in zip(answers["later"].to_pylist(), answers["windows"].to_pylist())]
        repeated[first] = np.concatenate([np.zeros(0, bool), *later])
        del first, later
        done, text, window = [], 0, 0
        for part in slices(table):
            words = counts[text:text + len(part)]
            windows = windows_in(words, width).sum()
            covered = covered_words(repeated[window:window + windows], words, width)
            text, window = text + len(part), window + windows
            gone = [int(c.sum()) for c in covered]
            left = [cut_words(t, c) if n else (t, []) for t, c, n in zip(part.column("text").to_pylist(), covered, gone)]
            done.append(pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array([t for t, _ in left], pa.binary()), pa.array(words), pa.array(gone, pa.int64()),
                 pa.array([r for _, r in left], runs)], ["row", "text", *RESULTS]))
        return pa.Table.from_batches(done)

    runs = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))
    answers = (blocks.groupBy("block")  # all columns, as below: the same shuffle can serve both
               .applyInArrow(send, "part int, block int, hashes binary, ids binary, which binary")
               .groupBy("part").applyInArrow(seen_earlier, "block int, part int, windows long, later binary"))
    schema = T.StructType([blocks.schema["row"], *T._parse_datatype_string(
        "text binary, n_words long, n_removed long, removed array<struct<first: long, words: long>>")])
    done = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    text = F.col("text").cast("string").alias(text_col)
    return done.select(*[text if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in RESULTS],
                       *RESULTS)
