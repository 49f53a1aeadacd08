"""Which tokens of two tokenizers cover the same bytes of a text, and how often they meet in a corpus."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.packing import byte_alphabet
from strata.llm.storage import stored
from strata.llm.words import sliced

#: A space after something other than white space, unless it ends the text: no token of either tokenizer reaches over it.
GAP, OTHER_GAP = re.compile(r"(?<=\S) (?!\Z)"), re.compile(r"\s |\A | \Z")
#: Words that are encoded in one call.
CALL = 500


class Tokenizers:
    """A byte-level ``tokenizer.json`` (first) and a sentencepiece model with byte fallback (second)."""

    def __init__(self, spec: str, model: bytes):
        self.first, self.second = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True  # a special token's string in a text is plain text
        self.first.model._resize_cache(0)  # words come once only
        byte, special = byte_alphabet(), {t.content for t in self.first.get_added_tokens_decoder().values()}
        tokens = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = ([t.encode() if t in special else bytes(byte[c] for c in t) for t in tokens],
                      [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)])
        if any(" " in p.decode(errors="ignore").lstrip(" ") for p in self.bytes[1]):
            raise ValueError("the second vocabulary has pieces that reach over a space between words")
        self.sizes = tuple(np.array([len(b) for b in known], np.int64) for known in self.bytes)
        numbers = [str(i) for i in range(max(map(len, self.bytes)))]
        self.spelled = [n + mark for mark in ",|;" for n in numbers]

    def tokens(self, text: str) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids of each tokenizer's tokens with the bytes of ``text`` at which they end; None if bytes differ.

        ``text`` starts with a space, which the second tokenizer adds by itself.
        """
        raw = text.encode()
        one, two = self.first.encode(text, add_special_tokens=False), self.second.encode(text[1:], return_type="offset_mapping")
        at = None if len(raw) == len(text) else np.append(
            np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))
        found = []
        for ids, spans, shift, known, sizes in ((one.ids, one.offsets, 0, self.bytes[0], self.sizes[0]),
                                                (two["ids"], two["offsets"], 1, self.bytes[1], self.sizes[1])):
            if b"".join(map(known.__getitem__, ids)) != raw:
                return None
            ids, ends = np.array(ids, np.int64), np.array([end for _, end in spans], np.int64) + shift
            ends, size = ends if at is None else at[ends], sizes[ids]
            if (np.diff(ends, prepend=0) != size).any():  # some tokens end inside a character
                ends = np.cumsum(size)
            found.append((ids, ends))
        return found


@lru_cache(maxsize=1)
def load_tokenizers(spec: str, model: bytes) -> Tokenizers:
    return Tokenizers(spec, model)


def before(sizes: np.ndarray) -> np.ndarray:
    """Sum of ``sizes`` before each place, and the whole sum at the end."""
    return np.append(0, np.cumsum(sizes))


class Words:
    """Alignment of distinct words, each with the space before it."""

    def __init__(self, tokenizers: Tokenizers, words: list[str]):
        good = np.ones(len(words), bool)
        found, ends, at, begin = [], np.empty(len(words), np.int64), 0, 0
        for end in self.calls(words):
            text = " " + " ".join(words[begin:end])
            ends[begin:end] = at + np.cumsum([len(w.encode()) + 1 for w in words[begin:end]])
            tokens = tokenizers.tokens(text)
            if tokens:
                found.append([(ids, stops + at) for ids, stops in tokens])
            else:
                for i in range(begin, end):
                    tokens = tokenizers.tokens(" " + words[i])
                    good[i] = tokens is not None
                    if tokens:
                        start = ends[i - 1] if i > begin else at
                        found.append([(ids, stops + start) for ids, stops in tokens])
            at, begin = int(ends[end - 1]), end
        none = (np.zeros(0, np.int64),) * 2
        (a, a_ends), (b, b_ends) = ([np.concatenate(x) for x in zip(*side)] for side in zip((none, none), *found))
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_sizes, b_sizes = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        a_before, b_before = before(a_sizes), before(b_sizes)
        self.good = good
        #: Groups, first and second tokens before each word.
        self.groups = np.append(0, np.searchsorted(cuts, ends, "right"))
        self.a, self.b = a_before[self.groups], b_before[self.groups]
        links = b_sizes[a_group]  # of each first token
        link_before = before(links)
        self.links = link_before[self.a]
        second = np.arange(link_before[-1]) + np.repeat(b_before[a_group] - link_before[:-1], links)
        self.pairs, self.link_pairs = np.unique(np.repeat(a, links) << 32 | b[second], return_inverse=True)
        most = len(tokenizers.spelled) // 3
        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + b_before[a_group]] = a + most * (np.arange(len(a)) + 1 == a_before[a_group + 1])
        marks[np.arange(len(b)) + a_before[b_group + 1]] = b + 2 * most * (np.arange(len(b)) + 1 == b_before[b_group + 1])
        spelled, cuts = list(map(tokenizers.spelled.__getitem__, marks.tolist())), (self.a + self.b).tolist()
        #: Groups of each word as text, each with a semicolon after it.
        self.spelled = ["".join(spelled[x:y]) for x, y in zip(cuts, cuts[1:])]

    @staticmethod
    def calls(words: list[str]):
        """Ends of runs of words that can be encoded as one text: one that ends in white space comes last."""
        begin = 0
        for i, word in enumerate(words, 1):
            if i - begin == CALL or i == len(words) or word[-1].isspace():
                yield i
                begin = i


def words_of(text: str | None) -> list[str]:
    """A text without the spaces at which it may be cut; other spaces stay in the words."""
    if not text:
        return []
    return GAP.split(text) if OTHER_GAP.search(text) else text.split(" ")


def align_block(tokenizers: Tokenizers, texts: list[str | None]) -> tuple[dict[str, list], dict[str, object]]:
    """Columns for each text, and for the block: its id pairs, their numbers of texts, and the pairs of each word."""
    index: dict[str, int] = {}
    of_text = [np.array([index.setdefault(w, len(index)) for w in words_of(t)], np.uint32) for t in texts]
    words = Words(tokenizers, list(index))
    of_text = [w if words.good[w].all() else w[:0] for w in of_text]
    every, cuts = np.concatenate(of_text).astype(np.int64), before(np.array([len(w) for w in of_text]))
    columns = {name: np.diff(before(np.diff(values)[every])[cuts])
               for name, values in (("n_a", words.a), ("n_b", words.b), ("n_groups", words.groups), ("n_links", words.links))}
    columns["groups"] = ["".join(map(words.spelled.__getitem__, w.tolist()))[:-1] for w in of_text]
    columns["words"] = [w.tobytes() for w in of_text]
    text = np.repeat(np.arange(len(texts)), np.diff(cuts))
    text, word = np.divmod(np.unique(text * len(index) + every), max(1, len(index)))
    links = np.diff(words.links)[word]
    place = np.arange(links.sum()) + np.repeat(words.links[word] - before(links)[:-1], links)
    held = np.unique(np.repeat(text, links) * len(words.pairs) + words.link_pairs[place]) % max(1, len(words.pairs))
    return columns, {"pairs": words.pairs, "texts": np.bincount(held, minlength=len(words.pairs)),
                     "link_pairs": words.link_pairs.astype(np.uint32).tobytes(), "links": words.links.astype(np.uint32).tobytes()}


def score_block(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """``n_best`` and ``count_sum`` of the texts of a block, from the corpus-wide counts of its pairs."""
    counts = counts.sort_by("pair")
    block = docs.filter(docs["link_pairs"].is_valid())
    docs = docs.filter(docs["link_pairs"].is_null())
    pairs, links = (np.frombuffer(block[c][0].as_py(), np.uint32) for c in ("link_pairs", "links"))
    words = [np.frombuffer(w, np.uint32) for w in docs["words"].to_pylist()]
    every, cuts = np.concatenate([np.zeros(0, np.uint32), *words]), before(np.array([len(w) for w in words], np.int64))
    for name, of_pair in (("n_best", counts["best"]), ("count_sum", counts["n"])):
        of_word = np.diff(before(np.asarray(of_pair, np.int64)[pairs])[links])
        docs = docs.append_column(name, pa.array(np.diff(before(of_word[every])[cuts]), pa.int64()))
    return docs


def align(docs: DataFrame, first: str | None = None, second: str | None = None, id_col: str = "doc_id",
          text_col: str = "text", groups: Column | None = None, block_bytes: int = 6_000_000) -> DataFrame:
    """The token groups of every whole text in which two tokenizers agree on both ends.

    The first tokenizer encodes a space and the text, the second the text, before which it puts a space
    itself. Their own character spans say where tokens end; where one ends inside a character, the
    decoded bytes do. Every byte at which tokens of both end closes a group. Tokens of one group are
    linked, each with each.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (like
    ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links to a second token that shares more documents with the first
    one than any other does, or as many) and ``count_sum`` (over all links, the documents in which
    that id pair is linked). ``groups`` may be an expression that is taken of that column at once, so that
    the full text isn't kept.

    Texts that are null, empty or changed by a tokenizer have no tokens: zeros and an empty ``groups``.
    Repeated rows count as documents of their own; null ids stay null; an empty table gives no rows;
    other columns are not read. ``first`` is the path of a byte-level ``tokenizer.json``, ``second`` of a
    sentencepiece model, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder
    ``TOKENIZER_DIR`` names.

    A task encodes each distinct word of a block of about ``block_bytes`` once. Only the distinct id
    pairs of each block are shuffled to be counted, and their counts go back to the block.
    """
    with open(first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    with open(second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        tokenizers, number = load_tokenizers(spec, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            schema = pa.schema([("block", pa.int64()), batch.schema.field(0), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                                ("groups", pa.string()), ("words", pa.binary()), ("pairs", pa.list_(pa.int64())),
                                ("texts", pa.list_(pa.int64())), ("link_pairs", pa.binary()), ("links", pa.binary())])
            for part in sliced(batch, 1, block_bytes):
                columns, block = align_block(tokenizers, part.column(1).to_pylist())
                for held, n in ((columns | {"doc_id": part.column(0)}, len(part)), ({k: [v] for k, v in block.items()}, 1)):
                    held["block"] = [number] * n
                    table = pa.table([pa.array(held[f.name], f.type) if f.name in held else pa.nulls(n, f.type) for f in schema], schema)
                    yield from table.to_batches(1000)
                number += 1

    made = rows.mapInArrow(run, f"block long, doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                "words binary, pairs array<long>, texts array<long>, link_pairs binary, links binary")
    made = stored(made.withColumn("groups", F.col("groups") if groups is None else groups), "alignment")
    pairs = made.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "texts"))).toDF("block", "pair", "n")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", (F.col("n") == most).cast("long"))
    answers = pairs.select("block", "pair").join(counts, "pair").select(F.col("block").alias("of"), "pair", "n", "best")
    wanted = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    group_type = made.schema["groups"].dataType.simpleString()
    return (made.drop("pairs", "texts").groupBy("block").cogroup(answers.groupBy("of"))
            .applyInArrow(lambda docs, counts: score_block(docs, counts).select(wanted),
                          f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups {group_type}, "
                          "n_best long, count_sum long"))
