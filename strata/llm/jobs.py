"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns one row per document, piece
or conversation with digests of what its operator made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import alignment, bpe, divergence, language, licenses, linedup, neardup, packing, quality, repeats, search
from strata.sources.dataset import read_table

#: What lies between words: space, tab, newline, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occurred earlier are cut out."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WORD_GAP), lambda w: w != "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of three or more lines that occurred earlier."""
    return linedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by two-word shingles at a similarity of 0.8."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts and whether it passes the base and the learned quality rules."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality.judge(docs, labels)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a known licence notice or text, and which."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth document, the ten documents that its whole text finds by BM25."""
    docs = read_table(spark, data_dir, "documents")
    return search.search(docs.where("doc_id % 20 = 0"), docs)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and its most telling terms."""
    return divergence.audit(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer's tokens line up in every document, with a digest of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.align(read_table(spark, data_dir, "documents"), groups=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
