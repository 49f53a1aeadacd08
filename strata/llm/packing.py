"""Best-fit packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import in_batches, sliced

#: How the byte-level vocabulary files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of token ids that a task hands on in one go.
SLICE_BYTES = 2_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load_encoder(spec: str) -> tiktoken.Encoding:
    """An encoder for the text of a byte-level ``tokenizer.json`` whose ids follow its merge order."""
    parsed, byte = json.loads(spec), byte_alphabet()
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fullest(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, int]]:
    """(length, copies) out of ``counts`` whose sum is the largest that fits ``room``.

    Subset sums are the bits of one integer. ``lengths`` holds the available lengths in ascending
    order; longer ones are tried first, so short ones stay for later gaps.
    """
    reach, full, steps = 1, 1 << room, []
    mask = (full << 1) - 1
    for i in range(bisect_left(lengths, room + 1) - 1, -1, -1):
        length = lengths[i]
        left, copies = min(counts[length], room // length), 1
        while left and reach < full:
            copies = min(copies, left)
            wider = (reach | reach << length * copies) & mask
            if wider != reach:
                steps.append((reach, length, copies))
                reach = wider
            left -= copies
            copies *= 2
        if reach >= full:
            break
    total, chosen = reach.bit_length() - 1, []
    for before, length, copies in reversed(steps):
        if not before >> total & 1:
            chosen.append((length, copies))
            total -= length * copies
    return chosen


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by minimum bin slack.

    Each sequence opens with the longest piece left and takes the combination of other pieces that
    fills it best; the same combination is used again while its pieces last.
    """
    rows = defaultdict(list)
    for row, length in enumerate(lengths.tolist()):
        rows[length].append(row)
    counts = {length: len(r) for length, r in rows.items()}
    available = sorted(counts)
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while available:
        longest = available[-1]
        counts[longest] -= 1
        need = defaultdict(int, {longest: 1})
        for length, copies in fullest(counts, available, capacity - longest):
            need[length] += copies
        counts[longest] += 1
        for _ in range(min(counts[length] // copies for length, copies in need.items())):
            at = 0
            for length, copies in need.items():
                for _ in range(copies):
                    row = rows[length].pop()
                    sequence[row], offset[row] = number, at
                    at += length
                counts[length] -= copies
            number += 1
        for length in need:
            if not counts[length]:
                available.remove(length)
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 2048, end_id: int = 0, group_bytes: int = 24_000_000) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``. Documents longer than ``capacity`` are cut into
    pieces of exactly that length after a first piece with the remainder; others stay whole. Pieces
    are dealt by a hash into groups of about ``group_bytes`` of text, and every group is packed by
    itself, so memory is bounded and only the last sequence or two of a group have gaps.

    Returns one row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. A null
    or empty text is the single token ``end_id``; repeated rows are packed as often as they occur;
    null ids stay null; other columns are not read. ``tokenizer`` is the path of a byte-level
    ``tokenizer.json``, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    groups = max(1, -(-size // group_bytes))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start long, length long, ids binary"

    def pieces(batches):
        encoder = load_encoder(spec)
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field(0).type), ("piece", pa.int32()), ("start", pa.int64()),
                                ("length", pa.int64()), ("ids", pa.binary())])

            def cut(batch=batch):
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    ids = np.append(ids, end_id).astype("<u4")
                    first = len(ids) % capacity or capacity
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        yield doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes()

            yield from in_batches(cut(), schema, lambda row: len(row[-1]) + 40, SLICE_BYTES)

    def place(key, table):
        sequence, offset = fill_sequences(table["length"].to_numpy(), capacity)
        table = table.drop_columns(["part"])
        placed = table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column(
            "offset", pa.array(offset))
        ids = placed.schema.get_field_index("ids")
        return pa.Table.from_batches([part for batch in placed.to_batches() for part in sliced(batch, ids, SLICE_BYTES)])

    return (rows.mapInArrow(pieces, columns)
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("part").applyInArrow(place, columns + ", sequence_id long, offset long"))
