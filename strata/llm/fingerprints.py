"""Fingerprints by context-triggered piecewise hashing, and how alike two fingerprints are.

A rolling hash over the last eight bytes ends a chunk wherever its lowest bits are zero, so an edit
changes the chunks around it and leaves the others as they were. A fingerprint lists a short hash of
every chunk. Texts of different lengths are compared at a block size that both fingerprints hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from strata.llm.words import mixed

#: A fingerprint has this many chunks at most at its smallest block size.
MOST_CHUNKS = 64
#: Block sizes of a fingerprint, each twice the one before.
SIZES = 3
DIGITS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+-", np.uint8)


def chunk_hashes(text: bytes) -> tuple[int, list[np.ndarray]]:
    """The smallest block size that gives ``MOST_CHUNKS`` at most, as a power of two, and the chunks' hashes by size."""
    if not text:
        return 0, [np.zeros(0, np.uint64)] * SIZES
    windows = np.ndarray(len(text), "<u8", b"\0" * 7 + text, strides=(1,))
    rolling = mixed(windows)
    for least in (max(0, (len(text) // MOST_CHUNKS).bit_length() - 3), 0):
        ends = np.flatnonzero(rolling & np.uint64((1 << least) - 1) == 0)
        if len(ends) > MOST_CHUNKS:
            break
    lowest = rolling[ends] & -rolling[ends]
    power = least if len(ends) <= MOST_CHUNKS else int(np.partition(lowest, -MOST_CHUNKS - 1)[-MOST_CHUNKS - 1]).bit_length()
    found = []
    for size in range(power, power + SIZES):
        starts = ends[lowest >= np.uint64(1 << size)] + 1
        found.append(mixed(np.add.reduceat(rolling, np.append(0, starts[starts < len(text)]))))
    return power, found


def fingerprint_of(text: bytes) -> str:
    """``power:chunks:chunks:chunks``, with two characters a chunk."""
    power, found = chunk_hashes(text)
    spelled = (DIGITS[np.stack([h >> np.uint64(58), h >> np.uint64(52) & np.uint64(63)], 1)].tobytes().decode() for h in found)
    return ":".join([str(power), *spelled])


def shared_chunks(a: str, b: str) -> int:
    """Length of the longest common subsequence of two lists of chunks; each bit of ``row`` stands for a chunk of ``a``."""
    places: dict[str, int] = {}
    for i in range(0, len(a), 2):
        places[a[i:i + 2]] = places.get(a[i:i + 2], 0) | 1 << (i >> 1)
    row = full = (1 << (len(a) >> 1)) - 1
    for i in range(0, len(b), 2):
        met = row & places.get(b[i:i + 2], 0)
        row = (row + met | row - met) & full
    return (len(a) >> 1) - row.bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 less the edit distance (chunks put in or taken out) as a share of all chunks; 0 without a common block size."""
    if a == b:
        return 1.0
    (power_a, *chunks_a), (power_b, *chunks_b) = a.split(":"), b.split(":")
    size = max(int(power_a), int(power_b))
    if abs(int(power_a) - int(power_b)) >= SIZES:
        return 0.0
    a, b = chunks_a[size - int(power_a)], chunks_b[size - int(power_b)]
    return 4.0 * shared_chunks(a, b) / (len(a) + len(b)) if a and b else 0.0


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of every whole text of a string column; null counts as empty."""
    return pa.array([fingerprint_of(t or b"") for t in text.cast(pa.binary()).to_pylist()], pa.string())


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns from 0 to 1; equal ones give 1, a null one gives null."""
    return pa.array([None if x is None or y is None else likeness_of(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())],
                    pa.float64())
