"""Splitting of CSV text lines with Spark's built-in regular expressions.

A field is either quoted -- it starts with a double quote, a doubled quote
inside stands for one quote, and the closing quote is followed by a comma or
the end of the line -- or unquoted, running to the next comma. Quotes inside
an unquoted field are kept as they are. Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with the comma before it; the line gets a leading comma so that
# every match is at least one character long and empty fields are kept.
# The repetition gives nothing back (``*+``), so a long quoted field needs no deep recursion.
_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'
_QUOTED = r'^"((?:[^"]|"")*+)"$'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_blank(line: Column) -> Column:
    """True for an empty line (after the carriage return is removed)."""
    return F.length(line) == 0


def split_fields(line: Column) -> Column:
    """Array of the line's fields, unquoted; empty fields stay empty strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def field_or_null(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) as text, NULL when missing or empty."""
    v = F.get(fields, i)
    return F.when(v != "", v)
