"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.sources.tables import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    The work behind ``df`` runs a single time, later jobs start from the files, and a lost
    executor costs nothing that was already written. The files stay until the shared folder is
    cleared, as other checkpoints do.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
