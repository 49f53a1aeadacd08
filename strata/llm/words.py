"""Words of a text and their hashes, shared by the operators that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd 64-bit multiplier (the golden ratio's bits) that spreads the low bits of a sum over the word.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of bytes other than space and the five ASCII control spaces."""
    return text.split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash a word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every input bit spread over all output bits (unsigned 64-bit, wrapping)."""
    values = (values ^ (values >> np.uint64(32))) * SPREAD
    return (values ^ (values >> np.uint64(29))) * SPREAD ^ (values >> np.uint64(32))


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size_of, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of about ``most`` bytes, by ``size_of(row)``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= most:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def sliced(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about ``most`` bytes of the texts in ``column``, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *np.flatnonzero(np.diff(sizes // most)) + 1, len(sizes)]
    for begin, end in zip(cuts, cuts[1:]):
        if begin < end:
            yield batch.slice(begin, end - begin)
