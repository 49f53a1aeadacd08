"""How the words of each source of a corpus differ from those of the other sources of its language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import sliced

#: What lies between terms: every ASCII character that is no letter.
GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole billionths, so sums are exact and independent of order.
UNIT = 1_000_000_000
#: Cells (terms times sources) that are compared in one go.
CELLS = 1_000_000

PARTIAL = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("n", pa.int64()), ("docs", pa.int64())])
SCORES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                    ("item", pa.string()), ("value", pa.int64())])


def term_counts(docs: pa.RecordBatch) -> pa.Table:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and ``source``.

    ``docs`` has these two columns and ``text``. Every group also gets a row with an empty term, so
    that groups without words are not lost.
    """
    lang, source = (docs.column(c).dictionary_encode() for c in ("lang", "source"))
    group = np.asarray(lang.indices, np.int64) * len(source.dictionary) + np.asarray(source.indices)
    words = pc.split_pattern_regex(pc.ascii_lower(docs.column("text")), GAPS)
    terms = pc.list_flatten(words).dictionary_encode()
    each = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
    each = each.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    each = each.append_column("group", pa.array(group[np.asarray(each["doc"])]))
    found = each.group_by(["group", "term"], use_threads=False).aggregate([("count_all", "sum"), ("count_all", "count")])
    found = pa.table([found["group"], terms.dictionary.take(found["term"]), found["count_all_sum"], found["count_all_count"]],
                     ["group", "term", "n", "docs"]).filter(pc.field("term") != "")
    present = np.unique(group)
    none = pa.array(np.zeros(len(present), np.int64))
    found = pa.concat_tables([found, pa.table([pa.array(present), pa.array([""] * len(present)), none, none], found.column_names)])
    at = np.asarray(found["group"])
    return pa.table([lang.dictionary.take(pa.array(at // len(source.dictionary))),
                     source.dictionary.take(pa.array(at % len(source.dictionary))), *found.columns[1:]], schema=PARTIAL)


def merged(tables: list[pa.Table]) -> pa.Table:
    """Partial counts of several blocks as one table without repeated keys."""
    if len(tables) == 1:
        return tables[0]
    sums = pa.concat_tables(tables).combine_chunks().group_by(["lang", "source", "term"], use_threads=False)
    return sums.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(PARTIAL.names)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * counts / totals)`` by long division, exact for totals up to 9 * 10**15."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What one term adds to the divergence of shares ``p`` from shares ``q``."""
    return (p - q) * (p - q) // q


def shard_scores(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """Divergences over one shard of a language's terms.

    ``terms`` has ``source``, ``term`` and ``n``; ``groups`` has every ``source`` of the language with
    its total ``n``, and the number of terms ``v``.
    """
    sources, totals = groups["source"].combine_chunks(), np.asarray(groups["n"])
    kinds, many = groups["v"][0].as_py() if len(groups) else 0, len(groups)
    known = terms["term"].combine_chunks().dictionary_encode()
    row, column = np.asarray(known.indices, np.int64), np.asarray(pc.index_in(terms["source"], sources), np.int64)
    order = np.argsort(row, kind="stable")
    row, column, n = row[order], column[order], np.asarray(terms["n"])[order]
    pairs, rows = np.zeros((many, many), np.int64), []
    step = max(1, CELLS // max(1, many))
    for begin in range(0, len(known.dictionary), step):
        end = min(begin + step, len(known.dictionary))
        a, b = np.searchsorted(row, [begin, end])
        counts = np.zeros((end - begin, many), np.int64)
        counts[row[a:b] - begin, column[a:b]] = n[a:b]
        p = shares(counts + 1, totals + kinds)
        whole = shares(counts.sum(1, keepdims=True) + 1, totals.sum() + kinds)
        for s in range(many):
            pairs[s] += distance(p[:, s:s + 1], p).sum(0)
        at, s = np.nonzero((counts > 0) & (p > whole))
        rows.append((at + begin, s, distance(p[at, s], whole[at, 0])))
    first, second = np.nonzero(~np.eye(many, dtype=bool))
    out = [(sources.take(pa.array(first)), "pair", sources.take(pa.array(second)), pairs[first, second])]
    if rows:
        at, s, value = map(np.concatenate, zip(*rows))
        found = pa.table({"s": s, "item": known.dictionary.take(pa.array(at)), "value": value}).sort_by(
            [("s", "ascending"), ("value", "descending"), ("item", "ascending")])
        s = np.asarray(found["s"])
        found = found.filter(pa.array(np.arange(len(s)) - np.searchsorted(s, s) < top))
        out.append((sources.take(found["s"].combine_chunks()), "term", found["item"].combine_chunks(), found["value"]))
    return pa.concat_tables(
        pa.table([source, pa.array([part] * len(source), pa.string()), item, value], SCORES.names[1:])
        for source, part, item, value in out)


def audit(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
          least_docs: int = 3, top: int = 200, block_bytes: int = 8_000_000, shard_rows: int = 500_000) -> DataFrame:
    """Divergence of every source from each other source of its language, and the terms that set it apart.

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased. A language keeps the terms
    found in at least ``least_docs`` of its documents. A term's share in a group is
    ``1 + floor(10**9 * (count + 1) / (total + kept terms))``; shares ``p`` and ``q`` are
    ``floor((p - q)**2 / q)`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 by falling value, then
    item). In part ``pair`` an item is another source of the language and the value the sum over all kept
    terms. In part ``term`` it is a term more frequent in the source than in its whole language, up to
    rank ``top``.

    Null texts, languages and sources count as empty. A source without any word still has its pairs; a
    language without kept terms gives pairs of value 0. Repeated rows count as often as they occur. An
    empty table gives no rows. Other columns are not read.

    Tasks count terms in Arrow blocks of ``block_bytes`` of text and merge their blocks, then Spark sums
    the counts, and shards of about ``shard_rows`` counts are compared. The cost of a shard grows with the
    square of the number of sources, as the result does.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))

    def count(batches):
        held = []
        for batch in batches:
            for part in sliced(batch, 2, block_bytes):
                held.append(term_counts(part))
                if len(held) == 4:
                    held = [merged(held)]
                    if len(held[0]) > 500_000:
                        yield from held.pop().to_batches(50_000)
        if held:
            yield from merged(held).to_batches(50_000)

    counts = (rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(counts.withColumn("in_docs", in_docs).where((F.col("in_docs") >= least_docs) | (F.col("term") == ""))
                  .select("lang", "source", "term", "n"), "term-counts")
    shards = max(1, -(-kept.count() // shard_rows))
    words = kept.where("term <> ''")
    kinds = words.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("v"))
    groups = (kept.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(kinds, "lang", "left").na.fill(0, "v")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .toDF("lang", "source", "n", "v", "shard"))

    def compare(key, terms, of_lang):
        found = shard_scores(terms, of_lang, top)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    scores = (words.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")).groupBy("lang", "shard")
              .cogroup(groups.groupBy("lang", "shard"))
              .applyInArrow(compare, "lang string, source string, part string, item string, value long"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (scores.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
