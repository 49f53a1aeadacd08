"""JSON text helpers over Spark's variant type.

Payloads are parsed with ``try_parse_json`` into a ``VARIANT`` (schema on
read: unknown fields are kept) and read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Bytes of text from which a valid document may be too large for a variant.
LONG = 8_000_000


def parse(text: Column) -> Column:
    """Variant of the text, SQL NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_valid(text: Column) -> Column:
    """True when the text parses as JSON (``null`` included), false otherwise."""
    long = F.from_json(text, "array<string>").isNotNull() | F.from_json(text, "map<string,string>").isNotNull()
    return F.coalesce(F.try_parse_json(text).isNotNull() | ((F.octet_length(text) > LONG) & long), F.lit(False))


def elements(text: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``, NULL for any other text.

    A variant holds at most 16 MB, so an array that doesn't fit is split into its elements first; a
    single element over the limit raises an error instead of getting lost.
    """
    each = F.transform(F.from_json(text, "array<string>"), lambda e: F.when(F.octet_length(e) > LONG, F.parse_json(e))
                       .otherwise(F.coalesce(F.try_parse_json(e), e.cast("variant"), F.parse_json(F.lit("null")))))
    return F.coalesce(as_array(F.try_parse_json(text)), F.when(F.octet_length(text) > LONG, each))


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the variant is an object with ``key`` among its keys (a null value counts)."""
    return F.coalesce(
        F.array_contains(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.lit(key)),
        F.lit(False),
    )


def get(v: Column, path: str, type_: str) -> Column:
    """Field at ``path`` cast to ``type_``; NULL when missing, JSON null or not castable."""
    return F.try_variant_get(v, path, type_)


def get_typed(v: Column, key: str, type_: str) -> Column:
    """Field ``key`` when its JSON type matches ``type_`` exactly, else NULL.

    ``type_`` is one of ``string``, ``int``, ``double``. Unlike :func:`get`, a
    number is not turned into text and a string is not turned into a number.
    """
    field = F.try_variant_get(v, f"$.{key}", "variant")
    kind = F.schema_of_variant(field)
    if type_ == "string":
        ok = kind == "STRING"
    elif type_ == "int":
        # Whole JSON numbers only: a fraction such as 2.5 is not an integer.
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    elif type_ == "double":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")
    else:
        raise ValueError(f"unsupported type {type_}")
    return F.when(ok, F.try_variant_get(field, "$", type_))


def to_text(v: Column) -> Column:
    """JSON text of a variant."""
    return F.to_json(v)
