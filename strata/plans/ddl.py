"""Creating the namespace and the typed, empty target tables of the two flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.dataset import read_table
from strata.sources.tables import new_workspace, shared_root

# Target tables of the loads: raw, history and latest for travel; raw and history for posts.
TARGET_TABLES = ["travel_raw", "travel_history", "travel_latest", "post_payloads", "post_history"]


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_table(spark: SparkSession, database: str, name: str, schema: StructType, location: str,
                 replace: bool = False) -> None:
    """Create ``database.name`` as an empty Parquet table of ``schema`` if absent.

    An existing table keeps its rows; with ``replace`` it is dropped and
    created again.
    """
    full = f"{_quote(database)}.{_quote(name)}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({cols}) USING parquet LOCATION '{location}'")


def describe(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per column of each table: table name, 1-based position, column name, Spark type name."""
    rows = []
    for name in names:
        for pos, f in enumerate(spark.table(f"{_quote(database)}.{_quote(name)}").schema.fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def create_typed_tables(spark: SparkSession, data_dir: str, database: str = "strata_targets",
                        replace: bool = False) -> DataFrame:
    """Create the namespace and the five target tables typed like the given tables of ``data_dir``."""
    root = new_workspace(spark, "create_typed_tables")
    # The namespace lives in the shared folder too, not in a warehouse folder local to this machine.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{shared_root(spark)}/strata/databases/{database}'")
    for name in TARGET_TABLES:
        schema = read_table(spark, data_dir, name).schema
        create_table(spark, database, name, schema, f"{root}/{name}", replace=replace)
    return describe(spark, database, TARGET_TABLES)
