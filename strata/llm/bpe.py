"""Encoding and decoding with a word-level byte-pair vocabulary, many words at a time."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.packing import byte_alphabet
from strata.llm.words import in_batches, sliced


class Vocabulary:
    """What a ``tokenizer.json`` says: how text is normalized and split, and which pairs merge in what order."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, splitter = parsed["model"], parsed["pre_tokenizer"]["pretokenizers"][0]
        if parsed["decoder"] or model["continuing_subword_prefix"] or model["unk_token"]:
            raise ValueError("only vocabularies without decoder, subword prefix and unknown token are supported")
        self.normalize = Tokenizer.from_str(spec).normalizer.normalize_str
        self.pattern = regex.compile(splitter["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.apart = re.compile(r"\s|" + self.specials.pattern)
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.tokens = {i: token for token, i in (ids | self.special).items()}
        symbols = sorted(byte_alphabet().items(), key=lambda x: x[1])
        self.inner = np.array([ids[c] for c, _ in symbols], np.int64)
        self.final = np.array([ids[c + end] for c, _ in symbols], np.int64)
        self.left, self.right, self.made = (
            np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in model["merges"])))
        self.size = max(self.tokens) + 1
        pairs = self.left * self.size + self.right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, -1 where the two never merge."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.by_pair[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian unsigned 32-bit) of each word.

        An index holds, for every pair that occurs, all its places in all words. The pair with the
        lowest rank merges everywhere at once; only its neighbours then enter or leave the index.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        ids = self.inner[raw]
        ids[ends - 1] = self.final[raw[ends - 1]]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        after[ends - 1] = before[ends - lengths] = -1
        places, active = defaultdict(list), []

        def enter(at: np.ndarray) -> None:
            rank = self.ranks(ids[at], ids[after[at]])
            order = np.argsort(rank, kind="stable")[np.count_nonzero(rank < 0):]
            at, rank = at[order], rank[order]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(at)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    if (r := int(rank[begin])) not in places:
                        heappush(active, r)
                    places[r].append(at[begin:end])

        enter(np.flatnonzero(after >= 0))
        while active:
            r = heappop(active)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[(ids[at] == self.left[r]) & (after[at] >= 0)]
            at = at[ids[after[at]] == self.right[r]]
            if self.left[r] == self.right[r]:
                at = first_of_overlaps(at, after)
            gone = after[at]
            beyond = after[gone]
            ids[at], ids[gone], after[at] = self.made[r], -1, beyond
            open_ended = beyond >= 0
            before[beyond[open_ended]] = at[open_ended]
            ahead = before[at]
            enter(np.concatenate([at[open_ended], ahead[ahead >= 0]]))
        left = ids >= 0
        bounds = np.append(0, np.cumsum(left)[ends - 1]) * 4
        joined = ids[left].astype("<u4").tobytes()
        return [joined[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def pieces(self, word: str) -> list[str | int]:
        """The parts of a word that merge separately; a special token's string is its id."""
        found = []
        for part in self.specials.split(word):
            found += [self.special[part]] if part in self.special else self.pattern.findall(self.normalize(part))
        return found

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each distinct word between ASCII separators."""
        plain, split = [], {}
        for word in words:
            if self.apart.search(text := word.decode()):
                split[word] = self.pieces(text)
            else:
                plain.append(word)
        whole = self.normalize(b" ".join(plain).decode()).split(" ")
        for word, text in zip(plain, whole, strict=True) if plain else ():
            split[word] = [text] if text.isalpha() else self.pattern.findall(text)
        distinct = {x for x in chain.from_iterable(split.values()) if isinstance(x, str)}
        known = dict(zip(distinct, self.merge([x.encode() for x in distinct]))) if distinct else {}
        known |= {i: i.to_bytes(4, "little") for i in self.special.values()}
        return {word: b"".join([known[x] for x in parts]) for word, parts in split.items()}

    def decode(self, ids: bytes) -> str:
        """Token strings joined by spaces, as a vocabulary without a decoder is read back."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def first_of_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Places of a pair of equal symbols without those that begin inside the one before."""
    kept, taken = [], -1
    for place, following in zip(at.tolist(), after[at].tolist()):
        if place != taken:
            kept.append(place)
            taken = following
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def load_vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = 16_000_000) -> DataFrame:
    """Token ids of every whole text, and the text those ids decode to.

    Each task splits its texts in blocks of about ``block_bytes`` into distinct words and merges all
    of those together. Nothing is shuffled. Returns ``doc_id``, ``ids`` (little-endian unsigned
    32-bit) and ``decoded`` for each row; null or empty texts have no ids and decode to an empty
    text. Other columns are not read. ``tokenizer`` is the path of a ``tokenizer.json``, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches):
        vocabulary = load_vocabulary(spec)
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("ids", pa.binary()), ("decoded", pa.string())])
            for part in sliced(batch, 1, block_bytes):
                yield from in_batches(block(vocabulary, part), schema, lambda row: len(row[1]) + len(row[2]) + 40)

    def block(vocabulary, batch):
        texts, words = batch.column(1).to_pylist(), set()
        for text in texts:
            words.update((text or b"").split())
        ids_of = vocabulary.encode_words(list(words)).__getitem__
        for doc_id, text in zip(batch.column(0).to_pylist(), texts):
            ids = b"".join(map(ids_of, (text or b"").split()))
            yield doc_id, ids, vocabulary.decode(ids)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
