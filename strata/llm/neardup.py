"""Near-duplicate documents: HyperMinHash sketches propose pairs, full shingle sets confirm them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.storage import stored
from strata.llm.words import SPREAD, hash_words, mixed, sliced, words_of

#: Registers of a sketch; bands of ROWS registers use 252 of them. At a similarity of 0.8 a pair shares no band once in 350,000 cases.
REGISTERS, BANDS, ROWS = 256, 42, 6
MANTISSA_BITS = 10
#: Standard errors by which an estimate may lie under the threshold before a pair is left out.
ERRORS = 5
#: Members of a band's bucket that are compared with one another in one go.
CHUNK = 1000
#: Bytes of text that are sketched in one go.
SLICE_BYTES = 2_000_000
#: Rows of a join side that may be sent to all executors (about 50 MB); with more, both sides are shuffled.
MOST_BROADCAST_ROWS = 1_000_000

_random = np.random.default_rng(11)
PROBES = _random.integers(0, REGISTERS, (256, REGISTERS))
WEIGHTS = _random.integers(0, 2**63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` lower-case words; a shorter text is one shingle."""
    words = hash_words(words_of(text and text.lower()))
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash of a set: for the smallest hash of each bucket, its leading zeros and the bits after them.

    The highest 8 bits of a hash choose the bucket. An empty bucket takes the register of the first
    full one on a fixed random path, so small sets agree as often as their similarity says.
    """
    bucket, first = np.unique((shingles >> np.uint64(56)).astype(np.int64), return_index=True)
    rest = shingles[first] & np.uint64(2**56 - 1)
    length = np.frexp(rest.astype(np.float64))[1]
    mantissa = rest >> np.maximum(length - 1 - MANTISSA_BITS, 0).astype(np.uint64) & np.uint64(2**MANTISSA_BITS - 1)
    out, full = np.zeros(REGISTERS, np.uint16), np.zeros(REGISTERS, bool)
    out[bucket], full[bucket] = (56 - length) << MANTISSA_BITS | mantissa.astype(np.int64), True
    if not full.all():
        empty = np.flatnonzero(~full)
        hits = full[PROBES[:, empty]]
        source = np.where(hits.any(0), PROBES[hits.argmax(0), empty], bucket[0])
        out[empty] = out[source]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key a band for each row of registers."""
    parts = sketches[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((parts * WEIGHTS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * SPREAD)


def similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a sketch with others, from the low byte of each register.

    Different registers agree in that byte by chance once in 256 times, which is taken off.
    """
    agree = (others == sketch).mean(-1)
    return (agree - 1 / 256) / (1 - 1 / 256)


def may_link(i: int, places, sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """The estimated similarity of document ``i`` with those at ``places``, 0 where they can't reach ``percent`` %.

    A small set fills its registers with few hashes, so its estimate errs more and rules out less.
    """
    least, most = np.minimum(sizes[i], sizes[places]), np.maximum(sizes[i], sizes[places])
    share, found = percent / 100, similarity(sketches[i], sketches[places])
    error = np.sqrt(share * (1 - share) / np.minimum(least, REGISTERS))
    return np.where((found >= share - ERRORS * error) & (100 * least >= percent * most), np.maximum(found, 1e-6), 0)


def joining(groups: np.ndarray, i: int, places: np.ndarray) -> np.ndarray:
    """Of ``places``, one for each other group than that of ``i``; all of these groups become one."""
    others, first = np.unique(groups[places], return_index=True)
    first = first[others != groups[i]]
    if len(first):
        groups[np.isin(groups, others)] = groups[i]
    return places[first]


def sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """``id``, ``n`` (size of the set), ``same`` (digest of the set), ``keys`` of the bands and ``sketch`` (low bytes)."""
    def run(batches):
        for batch in (part for whole in batches for part in sliced(whole, 1, SLICE_BYTES)):
            sets = [shingle_set(t, shingle) for t in batch.column(1).to_pylist()]
            rows = np.array([registers(s) if len(s) else np.zeros(REGISTERS, np.uint16) for s in sets])
            keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(rows).view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), keys.cast(pa.list_(pa.int64())),
                pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary())], ["id", "n", "same", "keys", "sketch"])

    return docs.mapInArrow(run, "id long, n long, same binary, keys array<long>, sketch binary")


def each_group(table, by):
    """The slices of an Arrow table, sorted by the columns ``by``, that have equal values in them."""
    table = table.sort_by([(c, "ascending") for c in by]).combine_chunks()
    change = np.zeros(max(0, len(table) - 1), bool)
    for c in by:
        values = table[c].to_numpy()
        change |= values[1:] != values[:-1]
    cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(table)]
    for begin, end in zip(cuts, cuts[1:]):
        if end - begin > 1:
            yield table.slice(begin, end - begin)


def sketches_of(table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)


def pairs_table(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*pairs) if pairs else ((), ())))
    once = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    return pa.table({"a": once[:, 0].copy(), "b": once[:, 1].copy()})


def nearest_earlier(percent: int):
    """In each bucket, every document with the most similar one before it, if they may be similar enough."""
    def find(table):
        pairs = []
        for bucket in each_group(table, ["key", "chunk"]):
            ids, sizes, sketches = bucket["id"].to_numpy(), bucket["n"].to_numpy(), sketches_of(bucket)
            for i in range(1, len(ids)):
                estimate = may_link(i, slice(0, i), sizes, sketches, percent)
                if estimate[best := int(estimate.argmax())] > 0:
                    pairs.append((ids[i:i + 1], ids[best:best + 1]))
        return pairs_table(pairs)

    return find


def outside_largest(component: np.ndarray) -> list[int]:
    """Places of all members but those of the largest component: every pair of two components has one of them."""
    values, counts = np.unique(component, return_counts=True)
    return np.flatnonzero(component != values[counts.argmax()]).tolist()


def between_components(every: bool, percent: int):
    """Finds, in each bucket, pairs of different components that may be similar enough.

    Either the most similar partner of each document outside the bucket's largest component, or as many
    pairs as it takes to connect all documents that have ``every`` such pair; fewer than documents both.
    """
    def find(table):
        pairs = []
        for bucket in each_group(table, ["key", "low", "high"]):
            ids, sizes, sketches, own = *(bucket[c].to_numpy() for c in ("id", "n")), sketches_of(bucket), bucket["component"].to_numpy()
            connected = np.arange(len(ids))
            for i in outside_largest(own):
                estimate = np.where(own != own[i], may_link(i, slice(None), sizes, sketches, percent), 0)
                found = joining(connected, i, np.flatnonzero(estimate)) if every else np.flatnonzero(estimate == max(1e-6, estimate.max()))[:1]
                pairs.append((ids[found], np.full(len(found), ids[i])))
        return pairs_table(pairs)

    return find


def compared_in_full(candidates: DataFrame, labels: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that join the components of documents connected by ``candidates``; each pair of such documents is compared.

    Texts go to cells of two chunks, of about 500 documents or a million shingles each, and only the
    links that join two components of a cell come back, so there are fewer links than documents.
    """
    clouds = components(candidates).toDF("id", "cloud").join(labels, "id")
    sizes = clouds.groupBy("cloud").agg(F.greatest(F.ceil(F.count("*") / 500), F.ceil(F.sum("n") / 1_000_000)).alias("chunks"))
    cells = stored(in_cells(clouds.join(sizes, "cloud"), "cloud"), "cells")
    total = cells.count()
    part = F.pmod(F.xxhash64("cloud", "low", "high"), F.lit(max(1, total // 500)))
    texts = docs.join(F.broadcast(cells) if total <= MOST_BROADCAST_ROWS else cells, "id")

    def compare(table):
        links = []
        for cell in each_group(table, ["cloud", "low", "high"]):
            ids, own = cell["id"].to_numpy(), cell["component"].to_numpy().copy()
            sets = [shingle_set(t.as_py(), shingle) for t in cell["text"]]
            sizes = np.array([len(x) for x in sets])
            known, inverse = np.unique(np.concatenate(sets), return_inverse=True)
            holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(inverse, kind="stable")]
            many = np.bincount(inverse, minlength=len(known))
            first, begin = np.cumsum(many) - many, np.cumsum(sizes) - sizes
            for i in outside_largest(own):
                held = inverse[begin[i]:begin[i] + sizes[i]]
                each = many[held]
                places = np.arange(each.sum()) + np.repeat(first[held] - (np.cumsum(each) - each), each)
                both = np.bincount(holders[places], minlength=len(ids))
                alike = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes - both))
                found = joining(own, i, alike)
                links.append((ids[found], np.full(len(found), ids[i])))
        return pairs_table(links)

    return texts.withColumn("part", part).groupBy("part").applyInArrow(compare, "a long, b long")


def in_cells(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` of each ``by`` dealt to its ``chunks``, and every two chunks (``low`` and ``high``) put together."""
    return (rows.withColumns({"own": F.pmod(F.xxhash64("id", by), F.col("chunks")), "other": F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))})
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "chunks"))


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are at least ``percent`` % similar.

    Pairs are dealt by ``b`` in groups of up to about 500, so one text is sent with many partners and
    a document with very many partners is spread over tasks.
    """
    once = pairs.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.min("b").alias("b"))
    pairs = stored(once.select(F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("a"), "b"), "pairs")
    chunks = pairs.groupBy("b").agg(F.ceil(F.count("*") / 500).alias("chunks"))
    total = pairs.count()
    chunk = F.pmod(F.xxhash64("a"), F.col("chunks"))
    dealt = stored(pairs.join(chunks, "b").select("a", "b", F.pmod(F.xxhash64("b", chunk), F.lit(max(1, total // 1000))).alias("part")), "dealt")
    roles = dealt.select("a", "b", "part", F.col("a").alias("id")).union(
        dealt.select("part", "b").distinct().select(F.lit(None).cast("long"), "b", "part", "b"))
    texts = docs.join(F.broadcast(roles) if 2 * total <= MOST_BROADCAST_ROWS else roles, "id")

    def compare(table):
        anchors, found = {}, []
        rows = list(zip(*(table[c].to_pylist() for c in ("a", "b", "text"))))
        for a, b, text in rows:
            if a is None:
                anchors[b] = shingle_set(text, shingle)
        for a, b, text in rows:
            if a is not None:
                one, other = shingle_set(text, shingle), anchors[b]
                both = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * both >= percent * (len(one) + len(other) - both):
                    found.append((np.array([a]), np.array([b])))
        return pairs_table(found)

    return texts.select("part", "a", "b", "text").groupBy("part").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their word shingles of at least ``percent`` %.

    1. Documents with the same shingle set form a class; only its smallest id goes on.
    2. Classes that agree in a whole band of registers meet in a bucket. Each is paired with the
       most similar one before it, by the collision-corrected estimate, and full sets confirm that.
    3. In buckets that still hold several components, each document outside the largest one is tried
       with its most similar partner elsewhere. Documents that still come near the threshold across
       components are then brought together and compared on full sets, each with each. So no link
       between components that share a band is lost, and no step returns more pairs than documents.

    Returns a row a document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (whether that is the document itself). Null or empty texts and null ids
    are linked with nothing and kept. Rows with the same id are one document and share a component.
    ``percent`` below 80 needs other bands.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketches = stored(sketched(docs, shingle), "sketches")
    real = sketches.where("n > 0 and id is not null")
    classes = stored(real.groupBy("same").agg(F.min(F.struct("id", "n", "keys", "sketch")).alias("c")).select("same", "c.*"), "classes")

    rows = classes.select("id", F.explode("keys").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(buckets, "key"), "buckets")
    with_sketch = classes.select("id", "n", "sketch")
    parts = max(1, shared.count() // 20_000)
    part = F.pmod(F.xxhash64("key", "chunk"), F.lit(parts))

    chunk = F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("size") / CHUNK)).alias("chunk")
    near = (shared.select("key", "id", chunk).join(with_sketch, "id").groupBy(part.alias("part"))
            .applyInArrow(nearest_earlier(percent), "a long, b long"))
    links = stored(confirmed(near, docs, shingle, percent), "links")

    for every in (False, True):
        labelled = shared.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed_up = (labelled.groupBy("key").agg(F.min("component").alias("m"), F.max("component").alias("n"))
                    .where("m <> n").select("key"))
        cells = in_cells(labelled.join(mixed_up, "key").select("key", "id", "component", F.ceil(F.col("size") / CHUNK).alias("chunks")), "key")
        cell = F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts))
        found = stored(cells.join(with_sketch, "id").groupBy(cell.alias("part"))
                       .applyInArrow(between_components(every, percent), "a long, b long"), "found")
        labels = labelled.select("id", "component").distinct().join(classes.select("id", "n"), "id")
        more = compared_in_full(found, labels, docs, shingle, percent) if every else confirmed(found, docs, shingle, percent)
        links = stored(links.union(more), "links")

    members = real.join(classes.select("same", F.col("id").alias("b")), "same").select(F.col("id").alias("a"), "b")
    found = components(links.union(members))
    out = sketches.select("id", "n").join(found, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
