"""Wall-clock conversions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the posts loading session, whose clock dates the closing of rows.
LOADER_ZONE = "Asia/Kolkata"


def utc_to_zone(ts_ntz: Column, zone: str = LOADER_ZONE) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` shown on the clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz)


def zone_date(ts_ntz: Column, zone: str = LOADER_ZONE) -> Column:
    """Calendar date of a UTC wall-clock time as seen in ``zone``."""
    return F.to_date(utc_to_zone(ts_ntz, zone))


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive wall-clock time, whatever the session or process zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
