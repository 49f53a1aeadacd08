"""Very long fields and payloads, odd line ends, and loads that stop halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import csvline

HEADER = "PersonID,PersonName,FlightID,Source,Destination,TravelDate"


def test_long_quoted_field_and_carriage_returns(spark):
    name = 'x""' * 50_000
    df = spark.createDataFrame([(f'P1,"{name}",F1\r\r',)], "line string").select(csvline.strip_cr(F.col("line")).alias("line"))
    row = df.select("line", csvline.split_fields(F.col("line")).alias("f")).first()
    assert row.line.endswith("F1\r") and not row.line.endswith("\r\r")
    assert row.f[1] == 'x"' * 50_000
