"""Conversations formatted as training examples, one for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is OPEN, the role, HEAD_END, the text and CLOSE.
OPEN, HEAD_END, CLOSE = "<s>[INST]", "[/INST]", "</s>"
#: Control strings in pieces: first character, backslashes that escaping added or found, the rest.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside every control string, escaped or not, so it can be undone."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def examples(conversations: DataFrame) -> DataFrame:
    """One training example for each assistant turn: all turns before it as context, only its text trainable.

    Turns are ordered by ``turn`` (nulls first, then by role and text); null roles and texts count
    as empty. A conversation that ends with another role gets a last example without a trainable
    part, so every turn can be read back from the last example. Repeated rows are repeated turns;
    rows without ``conv_id`` form one conversation; other columns are not read.

    Returns ``conv_id``, ``example`` (number of turns in it), ``last`` (whether it holds the whole
    conversation), ``text``, and the trainable part as ``loss_start`` (from 1) and ``loss_length``
    in characters. Each row joins the turns it needs, so no row holds more than one example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = grouped.select(
        "conv_id", F.size("turns").alias("n_turns"),
        F.transform("turns", lambda t: t.role == "assistant").alias("trained"),
        F.transform("turns", lambda t: escape(t.text)).alias("texts"),
        F.transform("turns", lambda t: F.concat(F.lit(OPEN), escape(t.role), F.lit(HEAD_END))).alias("heads"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n_turns")),
                    lambda i: F.element_at("trained", i) | (i == F.col("n_turns")))
    row = formatted.select("*", F.explode(ends).alias("example"))
    turns = F.zip_with(F.slice("heads", 1, F.col("example")), F.slice("texts", 1, F.col("example")),
                       lambda head, text: F.concat(head, text, F.lit(CLOSE)))
    target = F.length(F.element_at("texts", F.col("example")))
    made = row.select("conv_id", "example", (F.col("example") == F.col("n_turns")).alias("last"),
                      F.array_join(turns, "").alias("text"), target.alias("target"),
                      F.element_at("trained", F.col("example")).alias("trained"))
    return made.select("conv_id", "example", "last", "text",
                       (F.length("text") - len(CLOSE) - F.col("target") + 1).alias("loss_start"),
                       F.when(F.col("trained"), F.col("target")).otherwise(0).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted example as an array of ``role`` and ``text``."""
    closed = F.split(text, CLOSE)
    parts = F.transform(F.slice(closed, 1, F.size(closed) - 1),
                        lambda t: F.split(F.substr(t, F.lit(len(OPEN) + 1)), r"\[/INST\]"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def digests(formatted: DataFrame) -> DataFrame:
    """Each conversation read back from its examples: turns, trainable text, and characters written."""
    loss = unescape(F.substr("text", F.col("loss_start"), F.col("loss_length")))
    whole = F.array_join(F.transform(read_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    rows = formatted.select(
        "conv_id", "example", F.length("text").cast("long").alias("chars"), loss.alias("loss"),
        F.when(F.col("last"), F.size(read_turns(F.col("text"))).cast("long")).alias("n_turns"),
        F.when(F.col("last"), F.sha2(whole, 256)).alias("turns_sha256"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x.loss), "")
    read = rows.groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                       joined.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return read.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
