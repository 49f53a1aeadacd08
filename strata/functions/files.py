"""File name helpers for staged files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names the travel loader accepts: plain or gzip-compressed CSV files whose
# name starts with travel_history (case-sensitive).
TRAVEL_FILE_GLOB = "travel_history*.csv"


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Text up to and including the last '/' (empty for a bare name)."""
    return F.regexp_extract(path, r"^(.*/)?[^/]*$", 1)


def glob_regex(glob: str, compressed: bool = True) -> str:
    """Anchored regular expression for a file glob; optionally also its ``.gz`` form."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    body = "".join(out)
    return f"^{body}(\\.gz)?$" if compressed else f"^{body}$"


def matches_glob(name: Column, glob: str = TRAVEL_FILE_GLOB, compressed: bool = True) -> Column:
    """Case-sensitive match of a file name against the glob (and its ``.gz`` form)."""
    return F.coalesce(name.rlike(glob_regex(glob, compressed)), F.lit(False))


def glob_prefix(glob: str) -> str:
    """Text of the glob before its first asterisk."""
    return glob.split("*", 1)[0]


def starts_with_ignore_case(name: Column, prefix: str) -> Column:
    """True when the lower-cased name starts with the lower-cased prefix."""
    return F.coalesce(F.lower(name).startswith(prefix.lower()), F.lit(False))
