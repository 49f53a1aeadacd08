"""Piecewise fingerprints against a walk byte by byte, and likeness against a table of edit distances."""

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm.fingerprints import MOST_CHUNKS, SIZES, chunk_hashes, fingerprint, fingerprint_of, likeness, likeness_of, shared_chunks
from strata.llm.words import mixed


def rolling(text):
    return [int(mixed(np.array([int.from_bytes((b"\0" * 8 + text[:i])[-8:], "little")], np.uint64))[0]) for i in range(1, len(text) + 1)]


def plain_chunks(text):
    hashes, power = rolling(text), 0
    while sum(h % (1 << power) == 0 for h in hashes) > MOST_CHUNKS:
        power += 1
    found = []
    for size in range(power, power + SIZES):
        chunks, total, open_ended = [], 0, False
        for h in hashes:
            total, open_ended = total + h & 2**64 - 1, True
            if h % (1 << size) == 0:
                chunks.append(total)
                total, open_ended = 0, False
        found.append(chunks + [total] * open_ended)
    return power, found


def common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_chunks():
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abcdefgh \n", k=k)) for k in (1, 2, 7, 8, 63, 64, 65, 130, 700, 5000)]
    texts += [b"a" * 3000, b"ab" * 2000, "é\U0001f600".encode() * 50]
    for text in texts:
        power, found = chunk_hashes(text)
        wanted_power, wanted = plain_chunks(text)
        assert power == wanted_power and [list(map(int, h)) for h in found] == [
            [int(x) for x in mixed(np.array(c, np.uint64))] for c in wanted]


def test_shared_chunks():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices(["aa", "ab", "ba", "cc"], k=rng.randint(0, 70)) for _ in range(2))
        assert shared_chunks("".join(a), "".join(b)) == common(a, b)


def test_edits_move_a_fingerprint_little():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 9))) for _ in range(2000)]
    for n in (30, 300, 3000):
        text, other = (" ".join(rng.choices(words, k=n)).encode() for _ in range(2))
        at = len(text) // 3
        edited = text[:at] + b"some new words" + text[at:]
        assert likeness_of(*map(fingerprint_of, (text, edited))) > 0.7
        assert likeness_of(*map(fingerprint_of, (text, text[:len(text) // 2] + other[:len(text) // 2]))) > 0.35
        assert likeness_of(*map(fingerprint_of, (text, other))) < 0.15


def test_columns(docs_of):
    texts = [None, "", "a", "same text", "same text", "x" * 200_000]
    made = docs_of(list(enumerate(texts))).withColumn("fingerprint", fingerprint("text"))
    found = {r.doc_id: r for r in made.withColumn("same", likeness("fingerprint", F.lit(fingerprint_of(b"same text"))))
             .withColumn("none", likeness("fingerprint", F.lit(None).cast("string"))).collect()}
    assert [found[i].fingerprint for i in range(6)] == [fingerprint_of((t or "").encode()) for t in texts]
    assert [found[i].same for i in (0, 1, 3, 4, 5)] == [0, 0, 1, 1, 0] and {r.none for r in found.values()} == {None}
