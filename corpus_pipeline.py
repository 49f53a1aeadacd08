"""Prepares a corpus for training: language, repeated lines, near-duplicates, repeated passages, packing.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame;
every result is written as Parquet and read again as the next step's documents. All steps but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, linedup, neardup, packing, repeats
from strata.llm.storage import stored
from strata.sources.dataset import read_table


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with ``n_chars`` as the text is now."""
    counted = changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed
    return counted.select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without any letter, null and empty ones included; gives those without a ``lang`` the one found.

    Languages are learned from the rows that have one; without any such row, a table of texts has no
    language and nothing is kept.
    """
    found = docs.withColumn("_lang", language.languages_of(language.fit(docs))("text")["lang_pred"])
    known = found.where(F.col("_lang") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_lang")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts runs of lines that occurred earlier, of three lines or eight words at least; documents with nothing left go."""
    cut = linedup.remove_repeated_lines(docs)
    return with_text(docs, cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates (five-word shingles, similarity 0.8)."""
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 20 words or more that occurred earlier; documents with nothing left go."""
    cut = repeats.remove_repeats(docs)
    return with_text(docs, cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: every piece of a document with its place and token ids."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
