"""Exact BM25 search for many queries at once, over a block-max inverted index in shards."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import hash_words, sliced

K1, B = 1.2, 0.75
#: Documents in a block of the index; each frequent term has an upper bound for every block.
BLOCK = 8
#: A term in more than this part of a shard's documents is frequent.
FREQUENT = 1 / 4
#: Queries whose common terms a shard adds up at once.
TOGETHER = 256
#: A term is common if so many of these queries ask for it and it adds to more than this part of all their scores.
ASKED, COMMON = 8, 1 / 600
#: Weights that the table of common terms has at most.
TABLED = 4_000_000
#: Letters A-Z in lower case, other ASCII characters but digits as spaces.
FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Columns of a stored shard and the numbers in them; documents go by length, postings by term and document.
PARTS = {"ids": np.int64, "lengths": np.int64, "terms": np.int64, "found": np.int32, "docs": np.int32, "counts": np.int32}


def terms_of(text: bytes | None) -> np.ndarray:
    return hash_words((text or b"").translate(FOLD).split()).view(np.int64)


def postings_of(ids: np.ndarray, texts: Iterable[bytes | None]) -> dict[str, np.ndarray]:
    """The parts of a shard: how many documents each term is ``found`` in, which ``docs``, and the ``counts`` there."""
    lengths, bags = np.zeros(len(ids), np.int64), []
    for i, text in enumerate(texts):
        words = terms_of(text)
        lengths[i] = len(words)
        terms, counts = np.unique(words, return_counts=True)
        bags.append((terms, counts.astype(np.int32)))
    order = np.argsort(lengths, kind="stable")
    docs = np.repeat(np.arange(len(order), dtype=np.int32), [len(bags[i][0]) for i in order])
    terms, counts = (np.concatenate([bags[i][part] for i in order]) for part in (0, 1))
    del bags
    by_term = np.argsort(terms, kind="stable")
    terms, found = np.unique(terms[by_term], return_counts=True)
    return {"ids": ids[order], "lengths": lengths[order], "terms": terms, "found": found, "docs": docs[by_term], "counts": counts[by_term]}


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the spans that begin at ``starts``, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """Postings with their BM25 weights, and the highest weight of every frequent term in every block."""

    def __init__(self, parts: dict[str, np.ndarray], mean_length: float):
        self.ids, self.terms, self.docs, self.found = parts["ids"], parts["terms"], parts["docs"], parts["found"].astype(np.int64)
        self.norm = K1 * (1 - B + B * parts["lengths"] / mean_length)
        self.times = parts["counts"]
        self.weights, below = self.times * (K1 + 1), self.norm[self.docs]
        below += self.times
        self.weights /= below
        del below
        self.ends = np.cumsum(self.found)
        self.starts = self.ends - self.found
        # Frequent terms have block maxima beside their weights, all others their postings.
        self.width = -(-len(self.ids) // BLOCK) * BLOCK
        self.frequent = np.flatnonzero(self.found > len(self.ids) * FREQUENT)
        self.room = np.zeros((2, 0), np.int32)
        own, often = self.tables(self.frequent)
        self.most, self.own, self.often = own.reshape(len(own), self.width // BLOCK, BLOCK).max(2), own.T.copy(), often.copy()
        self.row, self.common = np.full(len(self.found), -1), self.frequent[:0]
        self.row[self.frequent] = np.arange(len(own))
        self.idf, self.asked, self.rare = np.zeros(len(self.found)), self.frequent[:0], np.zeros(self.width)

    def tables(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights and counts of ``terms`` (rows) in all documents; the next call writes over them."""
        cells = len(terms) * self.width
        if cells > self.room.shape[1]:
            self.room = np.zeros((2, cells), np.int32)
        weights, counts = self.room[0, :cells].view(np.float32), self.room[1, :cells]
        weights[:], counts[:] = 0, 0
        at = spans(self.starts[terms], self.found[terms])
        cell = np.repeat(np.arange(len(terms)) * self.width, self.found[terms]) + self.docs[at]
        weights[cell], counts[cell] = self.weights[at], self.times[at]
        return weights.reshape(-1, self.width), counts.reshape(-1, self.width)

    def finish(self, docs: np.ndarray) -> np.ndarray:
        """Whole scores of ``docs``: their ``rare`` terms are added up, those ``asked`` of the tables follow with their weights in ``idf``."""
        row = self.row[self.asked]
        often = row < len(self.often)
        counts = np.empty((len(docs), len(row)))
        counts[:, often], counts[:, ~often] = self.often[row[often], docs[:, None]], self.counts[row[~often] - len(self.often), docs[:, None]]
        return self.rare[docs] + (counts * (K1 + 1) / (counts + self.norm[docs][:, None]) * self.idf[self.asked]).sum(1)

    def shared(self, terms: list[np.ndarray], idf: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
        """For each of many queries: its rare terms and their weights, what its common terms add to the scores of
        all documents, the weights of its frequent terms, and what these add at most in every block.

        Which terms are ``common`` depends on the queries and holds until the next call.
        """
        self.row[self.common] = -1
        query, flat, weights = np.repeat(np.arange(len(terms)), [len(mine) for mine in terms]), np.concatenate(terms), np.concatenate(idf)
        asked = np.bincount(flat, minlength=len(self.found))
        gain = np.where((asked >= ASKED) & (self.row < 0), asked * self.found, 0)
        common = np.flatnonzero(gain > COMMON * len(terms) * len(self.ids))
        self.common = common[np.argsort(-gain[common], kind="stable")[:TABLED // max(1, self.width)]]
        self.row[self.common] = len(self.most) + np.arange(len(self.common))
        # The table has weights in single precision; the counts give them in double for the few documents that need it.
        table, self.counts = self.tables(self.common)
        # Single precision puts a sum of so many positive numbers wrong by less than this factor.
        self.slack = 1 + (len(self.most) + len(self.common) + 8) * 2.0 ** -23
        row, worth = self.row[flat], np.zeros((len(terms), len(self.most) + len(self.common)), np.float32)
        tabled = row >= 0
        worth[query[tabled], row[tabled]] = weights[tabled]
        often, rare = worth[:, :len(self.most)], flat[~tabled]
        ends = np.searchsorted(query[~tabled], np.arange(1, len(terms)))
        return list(zip(np.split(rare, ends), np.split(weights[~tabled], ends), worth[:, len(self.most):] @ table, often, often @ self.most))

    def top(self, terms: np.ndarray, idf: np.ndarray, k: int, least: float = 0.0, shared: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for the terms at the places ``terms`` of this shard.

        A document's bound is what its rare and common terms add up to (``shared`` has the latter), and for the
        frequent ones the highest weights of its block. The pivot moves from the highest bound down and counts
        its own weights instead; once the bound is below the k-th best of these, no document left can be better.
        Only the best are scored again in double precision. ``least`` is a score that ``k`` documents of other shards reach.
        """
        rare, weights, common, worth, blocks = shared or self.shared([terms], [idf])[0]
        sizes = self.found[rare]
        at = spans(self.starts[rare], sizes)
        self.rare = np.bincount(self.docs[at], self.weights[at] * np.repeat(weights, sizes), self.width)
        known = self.rare + common
        if not least and len(blocks) >= k:
            # The best of every BLOCK-th part: k different documents reach the k-th highest of these without their frequent terms.
            least = np.partition(known.reshape(BLOCK, -1).max(0), len(blocks) - k)[len(blocks) - k] / self.slack
        # Most documents fall short of what their block would have to add.
        left = np.flatnonzero((known > np.repeat(max(least - 2e-6, 0) / self.slack - blocks.astype(float), BLOCK))[:len(self.ids)])
        if not len(left):
            return self.ids[:0], np.zeros(0)
        bounds = (known[left] + blocks[left // BLOCK]) * self.slack
        docs, near, step = [left[:0]], np.zeros(0), 2 * k
        while len(left):
            if len(left) > step:
                highest = np.argpartition(-bounds, step)
                now, left, bounds = left[highest[:step]], left[highest[step:]], bounds[highest[step:]]
            else:
                now, left = left, left[:0]
            docs.append(now)
            near = np.append(near, (known[now] + self.own[now] @ worth) * self.slack)
            if len(near) >= k:
                least = max(least, np.partition(near, len(near) - k)[len(near) - k] / self.slack ** 2)
                if len(left):
                    left, bounds = left[bounds >= least - 2e-6], bounds[bounds >= least - 2e-6]
            step *= 2
        docs = np.concatenate(docs)[near >= least - 2e-6]
        if not len(docs):
            return self.ids[:0], np.zeros(0)
        self.idf[terms], self.asked = idf, terms[self.row[terms] >= 0]
        scores = np.round(self.finish(docs), 6)
        self.idf[terms] = 0
        docs, scores = docs[scores > 0], scores[scores > 0]
        best = np.lexsort((self.ids[docs], -scores))[:k]
        return self.ids[docs[best]], scores[best]


def search(queries: DataFrame, docs: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           shard_bytes: int = 20_000_000, query_terms: int = 4_000_000) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each row of ``queries``, a table like ``docs``.

    A query's terms are all distinct words of its text. The index is built once, where the documents
    are read, in shards of about ``shard_bytes`` of text, and stored. Document frequencies are summed over
    all shards, so every shard scores with the same weights and the best of all shards are the best
    overall. Queries go to the shards in blocks of about ``query_terms`` terms, one job a block,
    so no posting and no text is shuffled. The work grows with queries times documents.

    Returns ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (six decimals); equal scores go
    by the smaller id. Documents that share no word with a query don't turn up, so null and empty
    texts neither find nor are found. Rows with a null id are left out; repeated rows of ``docs``
    turn up as often as they occur, and the texts of a repeated query id count as one.
    """
    spark = docs.sparkSession
    docs, queries = (t.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
                     .where("id is not null and text is not null") for t in (docs, queries))

    def index(batches):
        held, size = [], 0
        for part in (part for batch in batches for part in sliced(batch, 1, shard_bytes // 4)):
            held.append(part)
            size += part.nbytes
            if size >= shard_bytes * 3 // 2:
                # The rest stays, so that no small shard is left over: each costs every query a call.
                cut = max(1, len(held) * 2 // 3)
                yield shard_row(held[:cut])
                held = held[cut:]
                size = sum(part.nbytes for part in held)
        if held:
            yield shard_row(held)

    def shard_row(held):
        ids = np.concatenate([part.column(0).to_numpy() for part in held])
        parts = postings_of(ids, (text.as_py() for part in held for text in part.column(1)))
        values = [parts[name].astype(kind).tobytes() for name, kind in PARTS.items()]
        return pa.RecordBatch.from_arrays([pa.array([len(ids)]), pa.array([int(parts["lengths"].sum())]), *(pa.array([v], pa.binary()) for v in values)],
                                          ["n_docs", "n_words", *PARTS])

    def frequencies_of(batches):
        for row in (row for batch in batches for row in zip(batch.column(0), batch.column(1))):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(v.as_buffer(), PARTS[name]).astype(np.int64))
                                              for name, v in zip(("terms", "found"), row)], ["term", "n"])

    def list_terms(batches):
        for part in (part for batch in batches for part in sliced(batch, 1, 4_000_000)):
            words = [np.unique(terms_of(t)) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part.column(0).to_numpy(), [len(w) for w in words])),
                                              pa.array(np.concatenate(words))], ["query_id", "term"])

    shards = stored(docs.mapInArrow(index, "n_docs long, n_words long, " + ", ".join(f"{name} binary" for name in PARTS)), "index")
    n_docs, n_words = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    frequencies = stored(shards.select("terms", "found").mapInArrow(frequencies_of, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")), "frequencies")
    asked = stored(queries.mapInArrow(list_terms, "query_id long, term long").groupBy("query_id").agg(F.collect_set("term").alias("terms")), "queries")
    blocks = -(-asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // query_terms)
    # A task answers with one list a query for all its shards, so a fixed number of tasks keeps the answers in proportion to the queries.
    tasks = 2 * spark.sparkContext.defaultParallelism
    idf = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf")

    def answers(block):
        """The best of all shards for one block of queries, which every task holds whole."""
        mine = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        known = mine.select(F.explode("terms").alias("term")).distinct().join(frequencies, "term").select("term", idf).orderBy("term").toArrow()
        rows = mine.toArrow().combine_chunks()
        if not len(rows) or not len(known):
            return None
        vocabulary, weights = known["term"].to_numpy(), known["idf"].to_numpy()
        lists = rows["terms"].combine_chunks()
        terms = lists.flatten().to_numpy()
        places = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1).astype(np.int32)
        places[vocabulary[places] != terms] = -1
        # Queries that hold the same of the most frequent terms stand together, as they have more terms in common.
        sizes, bits = lists.value_lengths().to_numpy().astype(np.int64), np.zeros(len(vocabulary) + 1, np.uint64)
        often = np.argsort(weights, kind="stable")[:64]
        bits[often] = np.uint64(1) << np.arange(63, 63 - len(often), -1).astype(np.uint64)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(np.bitwise_or.reduceat(bits[places], starts), kind="stable")
        places = places[spans(starts[order], sizes[order])]
        sent = spark.sparkContext.broadcast((rows["query_id"].to_numpy()[order], np.append(0, np.cumsum(sizes[order])), places, vocabulary, weights))

        def answer(batches):
            ids, ends, places, vocabulary, weights = sent.value
            # The best of all shards of this task, the k-th best score last.
            best, scores = np.zeros((len(ids), k), np.int64), np.zeros((len(ids), k))

            def ask(shard):
                here = np.minimum(np.searchsorted(shard.terms, vocabulary), len(shard.terms) - 1)
                here = np.append(np.where(shard.terms[here] == vocabulary, here, -1), -1)
                for first in range(0, len(ids), TOGETHER):
                    mine = [places[begin:end] for begin, end in zip(ends[first:first + TOGETHER], ends[first + 1:])]
                    mine = [terms[here[terms] >= 0] for terms in mine]
                    shared = shard.shared([here[terms] for terms in mine], [weights[terms] for terms in mine])
                    for query, (terms, known) in enumerate(zip(mine, shared), first):
                        found, reached = shard.top(here[terms], weights[terms], k, scores[query, -1], known)
                        if len(found):
                            found, reached = np.append(best[query], found), np.append(scores[query], reached)
                            order = np.lexsort((found, -reached))[:k]
                            best[query], scores[query] = found[order], reached[order]

            for batch in batches:
                for row in range(len(batch)):
                    parts = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in PARTS.items()}
                    if len(parts["terms"]):
                        ask(Shard(parts, n_words / n_docs))
            hit = scores > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, hit.sum(1))), pa.array(best[hit]), pa.array(scores[hit])],
                                             ["query_id", "doc_id", "score"])

        hits = shards.select(*PARTS).coalesce(tasks).mapInArrow(answer, "query_id long, doc_id long, score double")
        ranked = hits.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "doc_id"))), 1, k).alias("hits"))
        done = stored(ranked, "hits")
        sent.destroy()
        return done

    parts = [part for part in map(answers, range(blocks)) if part is not None]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    return reduce(DataFrame.unionByName, parts).select("query_id", F.posexplode("hits").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.below")).alias("score"))
