"""Column helpers shared by the history operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-row end dates: type 2 travel history uses the last day of year 9999,
# the flagged post history uses 12 December 9999.
TRAVEL_OPEN_END = dt.date(9999, 12, 31)
POSTS_OPEN_END = dt.date(9999, 12, 12)

# Travel columns: the six CSV fields in file order, then lineage.
TRAVEL_FIELDS = ["person_id", "person_name", "flight_id", "source", "destination", "travel_date"]
TRAVEL_RAW_COLUMNS = TRAVEL_FIELDS + ["source_filename", "insert_ts", "batch_id"]
TRAVEL_HISTORY_COLUMNS = TRAVEL_FIELDS + ["source_filename", "vendor_ts", "end_dt", "batch_id"]
TRAVEL_LATEST_COLUMNS = TRAVEL_FIELDS + ["source_filename", "vendor_ts"]
# Columns the latest-table merge compares and sets; the name is set on insert only.
TRAVEL_TRACKED = ["flight_id", "source", "destination", "travel_date", "source_filename", "vendor_ts"]

# Order of a person's versions within one load, after batch_id. The trailing
# columns make the order total up to identical rows.
TRAVEL_VERSION_ORDER = ["travel_date", "source_filename", "flight_id", "person_name", "source", "destination"]

POSTS_HISTORY_COLUMNS = [
    "user_id", "post_id", "post_message", "vendor_date", "source_payload",
    "current_flag", "end_date", "batch_id",
]


def differs(a: Column, b: Column, null_safe: bool = True) -> Column:
    """True when two values differ; with ``null_safe`` a NULL differs from a value."""
    if null_safe:
        return ~a.eqNullSafe(b)
    return a != b


def any_differs(pairs: Sequence[tuple[Column, Column]], null_safe: bool = True) -> Column:
    """OR of :func:`differs` over column pairs (the merge change guard)."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b, null_safe)
    return out


def changed_names(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Array of the names whose pair of values differs null-safely, in the given order."""
    return F.filter(
        F.array(*[F.when(differs(a, b), F.lit(name)) for name, a, b in pairs]),
        lambda x: x.isNotNull(),
    )


def midnight(ts: Column) -> Column:
    """Timestamp (without zone) of the start of the day of ``ts``."""
    return F.to_timestamp_ntz(F.to_date(ts))
