"""Staged travel CSV files, seen as lines: listing, selection, parsing and validation.

Staged files are handled as a lines frame -- ``file_path``, ``line_no``
(1 = header), ``line``, ``file_size``, ``file_modified`` -- which
:func:`strata.sources.stage.read_stage` builds from a folder of plain or
gzip-compressed files. Fields bind by position to a declared six-field schema;
nothing is inferred. All parsing runs as built-in expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.clock import wall_clock

from strata.functions import csvline
from strata.functions.files import (
    TRAVEL_FILE_GLOB,
    file_name,
    folder,
    glob_prefix,
    matches_glob,
    starts_with_ignore_case,
)
from strata.functions.history import TRAVEL_FIELDS

# Maximum text lengths of the travel fields (person name 255, the others 10).
FIELD_MAX_LENGTH = {
    "person_id": 10,
    "person_name": 255,
    "flight_id": 10,
    "source": 10,
    "destination": 10,
}
DATE_FORMAT = "yyyy-MM-dd"
ARCHIVE_FOLDER = "processed_datafiles/"


def listing(lines: DataFrame, glob: str = TRAVEL_FILE_GLOB) -> DataFrame:
    """One row per staged file: name, size, time, line count, and whether the loader selects it."""
    return (
        lines.groupBy("file_path")
        .agg(
            F.first("file_size").alias("file_size"),
            F.first("file_modified").alias("file_modified"),
            F.count("*").alias("lines"),
        )
        .select(
            "file_path",
            file_name(F.col("file_path")).alias("file_name"),
            "file_size",
            "file_modified",
            "lines",
            matches_glob(file_name(F.col("file_path")), glob).alias("eligible"),
        )
    )


def prefix_match(lines: DataFrame, glob: str = TRAVEL_FILE_GLOB) -> DataFrame:
    """Files whose name starts, ignoring case, with the glob's text before its first '*'."""
    prefix = glob_prefix(glob)
    files = lines.select("file_path").distinct()
    name = file_name(F.col("file_path"))
    return files.select("file_path", name.alias("file_name"), starts_with_ignore_case(name, prefix).alias("matched"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, without a trailing CR, blank lines removed."""
    clean = csvline.strip_cr(F.col("line"))
    return (
        lines.where(F.col("line_no") > 1)
        .select("file_path", "line_no", F.col("line"), clean.alias("_text"))
        .where(~csvline.is_blank(F.col("_text")))
    )


def preview(lines: DataFrame) -> DataFrame:
    """First six fields of every data line of every staged file, before validation."""
    d = data_lines(lines).withColumn("_f", csvline.split_fields(F.col("_text")))
    return d.select(
        "file_path",
        "line_no",
        *[csvline.field_or_null(F.col("_f"), i).alias(f"f{i + 1}") for i in range(6)],
        F.size("_f").cast("int").alias("fields"),
    )


def eligible_lines(lines: DataFrame, glob: str = TRAVEL_FILE_GLOB) -> DataFrame:
    """Lines of files the loader reads: matching names, each name once (first path wins)."""
    named = lines.withColumn("_name", file_name(F.col("file_path")))
    chosen = (
        named.where(matches_glob(F.col("_name"), glob))
        .groupBy("_name")
        .agg(F.min("file_path").alias("file_path"))
        .select("file_path")
    )
    return named.join(chosen, on="file_path", how="left_semi").drop("_name")


def parse(lines: DataFrame) -> DataFrame:
    """Typed fields and the first failed rule of each data line (``reason`` NULL when valid)."""
    d = data_lines(lines).withColumn("_f", csvline.split_fields(F.col("_text")))
    fields = {name: csvline.field_or_null(F.col("_f"), i) for i, name in enumerate(TRAVEL_FIELDS)}
    too_long = F.lit(False)
    for name, limit in FIELD_MAX_LENGTH.items():
        too_long = too_long | F.coalesce(F.length(fields[name]) > limit, F.lit(False))
    date_text = fields["travel_date"]
    parsed_date = F.try_to_date(date_text, DATE_FORMAT)
    bad_date = date_text.isNotNull() & (parsed_date.isNull() | (F.date_format(parsed_date, DATE_FORMAT) != date_text))
    reason = (
        F.when(F.size("_f") != 6, F.lit("field_count"))
        .when(too_long, F.lit("too_long"))
        .when(bad_date, F.lit("bad_date"))
    )
    return d.select(
        "file_path",
        "line_no",
        "line",
        *[fields[n].alias(n) for n in TRAVEL_FIELDS[:5]],
        F.when(F.size("_f") == 6, parsed_date).alias("travel_date"),
        reason.alias("reason"),
    )


def valid_rows(parsed: DataFrame, load_ts: dt.datetime, batch_id: int) -> DataFrame:
    """Raw rows of the valid lines, stamped with file name, load time and batch."""
    return parsed.where(F.col("reason").isNull()).select(
        *TRAVEL_FIELDS,
        file_name(F.col("file_path")).alias("source_filename"),
        wall_clock(load_ts).alias("insert_ts"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def archive_plan(lines: DataFrame, glob: str = TRAVEL_FILE_GLOB) -> DataFrame:
    """Every eligible staged path (all folder copies) and where it moves after the load."""
    files = lines.select("file_path").distinct()
    name = file_name(F.col("file_path"))
    return files.where(matches_glob(name, glob)).select(
        "file_path", F.concat(folder(F.col("file_path")), F.lit(ARCHIVE_FOLDER), name).alias("archive_path")
    )
