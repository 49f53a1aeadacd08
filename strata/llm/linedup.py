"""Removal of runs of lines that already occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import bound
from strata.llm.storage import stored

#: A key with more than one in FREQUENT of all rows is frequent, so there are fewer than FREQUENT such keys. Their
#: rows are dealt out over SALTS tasks.
FREQUENT = 1000
SALTS = 64


def remove_repeated_lines(docs: DataFrame, run: int = 3, words: int = 8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus, if it has ``run`` lines or ``words`` words.

    Lines are compared as they are; blank lines don't count and always stay. Earlier means in a
    document with a smaller id, or further ahead in the same one, judged on the input.

    Winnowing picks the smallest line hash of every ``run`` consecutive lines as a fingerprint, so two
    equal runs always share one. The positions of fingerprints that occur again are joined, and each is
    extended both ways to the windows that it stands for. Of windows with the same lines (two hashes of
    each line) the first stays and the later ones go; a longer run goes as its overlapping windows.
    Shorter runs with enough words are their own fingerprint. Counts and first positions are summed up
    before the shuffle, and the positions of a line that a third of all documents share are spread over
    many tasks.

    Returns the columns of ``docs`` with the shortened text and ``lines_removed`` (a column of that
    name is replaced). Null texts stay null. Rows equal in id and text count as one document and are
    cut alike; null ids come first.
    """
    others = [c for c in docs.columns if c not in (text_col, "lines_removed")]
    rows = docs.select(F.struct(*others).alias("row"), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
                       .alias("doc"), F.col(text_col).alias("text"))
    lines = F.split("text", "\n")
    solid = F.filter(lines, lambda x: F.trim(x) != "")
    hashed = rows.select("doc", F.transform(solid, lambda x: F.struct(
        F.xxhash64(x).alias("hash"), F.hash(x).alias("other"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))).alias("lines")).where(F.size("lines") > 0)
    prints = bound(F.col("lines"), lambda lines: bound(lines["hash"], lambda hashes: bound(lines["words"], lambda counts: F.flatten(F.array_compact(
        F.array(*[whole_windows(lines, counts, width, words) for width in range(1, run)], fingerprints(lines, hashes, run)))))))
    prints = stored(hashed.select("doc", F.explode(prints).alias("p")).select("doc", "p.*"), "line-fingerprints")

    repeated = stored(prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1"), "repeated-fingerprints")
    placed = stored(spread_join(prints, repeated, "print").select("doc", F.explode("windows").alias("w")).select("doc", "w.*"), "repeated-windows")
    first = stored(placed.groupBy("content").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"), "first-windows")
    later = (spread_join(placed, first, "content").where(~F.struct("doc", "start").eqNullSafe(F.col("first")))
             .groupBy(F.xxhash64("doc").alias("key")).agg(F.collect_set(F.struct("start", "width")).alias("runs")))

    cut = rows.withColumn("key", F.xxhash64("doc")).join(later, "key", "left").withColumn("cut", F.when(
        F.col("runs").isNotNull(), bound(F.split("text", "\n"), lambda lines: without_runs(lines, F.col("runs")))))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.col("cut.text"))
    return cut.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"],
                      F.coalesce("cut.removed", F.lit(0)).alias("lines_removed"))


def without_runs(lines, runs):
    """``lines`` joined without the runs that start at the given lines (blank ones not counted), and how many went."""
    solid = F.array_compact(F.transform(lines, lambda x, i: F.when(F.trim(x) != "", i + 1)))
    gone = bound(solid, lambda places: F.array_distinct(F.flatten(F.transform(runs, lambda r: F.slice(places, r.start, r.width)))))

    def join(gone):
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), gone)
        return F.struct(F.array_join(F.transform(kept, lambda i: F.element_at(lines, i)), "\n").alias("text"),
                        F.size(gone).alias("removed"))

    return bound(gone, join)


def spread_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keys``, which has each key once and the number ``n`` of its rows.

    The rows of frequent keys are dealt out by document, and those keys are sent to all of their tasks.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT > total
    known = F.broadcast(keys.where(frequent).select(key, F.lit(SALTS).alias("tasks")))
    dealt = rows.join(known, key, "left").withColumn("salt", F.pmod(F.xxhash64("doc"), F.coalesce("tasks", F.lit(1))).cast("int"))
    salts = F.when(frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(keys.withColumn("salt", F.explode(salts)), [key, "salt"])


def fingerprints(lines, hashes, run):
    """The smallest hash of every ``run`` lines, once for each place, with the windows it stands for; null for shorter texts."""
    starts = F.sequence(F.lit(1), F.size(lines) - (run - 1))
    smallest = F.transform(starts, lambda i: bound(F.slice(hashes, i, run), lambda part: bound(F.array_min(part), lambda least: F.struct(
        least.alias("hash"), (i + F.array_position(part, least)).alias("at")))))

    def chosen(least):
        """Windows with the same place of their smallest hash follow each other."""
        new = F.filter(starts, lambda i: (i == 1) | (least[i - 1]["at"] != F.try_element_at(least, F.greatest(i - 1, F.lit(1)))["at"]))
        return F.transform(new, lambda i: F.struct(least[i - 1]["hash"].alias("print"), F.transform(
            F.filter(F.sequence(i, F.least(i + (run - 1), F.size(least))), lambda k: least[k - 1]["at"] == least[i - 1]["at"]),
            lambda k: window(lines, k, run)).alias("windows")))

    return F.when(F.size(lines) >= run, bound(smallest, chosen))


def whole_windows(lines, counts, width, words):
    """Windows of ``width`` lines that hold at least ``words`` words, each its own fingerprint; null for shorter texts."""
    starts = F.filter(F.sequence(F.lit(1), F.size(lines) - (width - 1)),
                      lambda i: sum((counts[i + k] for k in range(width - 1)), counts[i - 1]) >= words)
    return F.when(F.size(lines) >= width, F.transform(starts, lambda i: bound(window(lines, i, width), lambda w: F.struct(
        w["content"]["hash"].alias("print"), F.array(w).alias("windows")))))


def window(lines, start, width):
    """A window of lines: its place and two hashes of what it holds."""
    part = F.slice(lines, start, width)
    return F.struct(start.alias("start"), F.lit(width).alias("width"),
                    F.struct(F.xxhash64(part["hash"]).alias("hash"), F.hash(part["other"]).alias("other")).alias("content"))
