"""Target tables of plain Parquet folders, one for each load.

Every write has a folder of its own, ``<root>/<table>/<version>/load=<load>-<random>``. The
``_SUCCESS`` file that Spark adds once a write has ended makes it part of the table; what a stopped job left has
none and is never read, so a rerun simply writes again. Loads added to a table lie side by side in
one version. Replacing or emptying the table starts the next version, and readers take the newest.

The load number in the folder's name is also the table's progress: a load found there is not added
again, and the largest one is the last that was applied.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from strata.sources import fs

#: Partition column of tables that keep rows a later load can change apart from those that stay as they are.
OPEN = "is_open"
COMPLETE = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """Shared folder named by the cluster in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/strata/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared root, and read back from there."""
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass
class TableState:
    """The complete folders of a table's newest version, by load number (None for a table emptied without one)."""

    version: int = 0
    folders: dict[int | None, str] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return bool(self.folders)

    @property
    def replaced(self) -> bool:
        """Whether earlier contents are gone."""
        return self.version > 0

    @property
    def values(self) -> list[int]:
        return sorted(v for v in self.folders if v is not None)

    @property
    def value(self) -> int | None:
        """The last load that the table holds."""
        return max(self.values, default=None)


@dataclass
class TableStore:
    """Target tables under one root folder. One job writes a table at a time."""

    spark: SparkSession
    root: str

    def state(self, table: str) -> TableState:
        found = TableState()
        for path in fs.matching(self.spark, f"{self.root}/{table}/*/*/{COMPLETE}"):
            folder = path.rsplit("/", 1)[0]
            version, name = folder.rsplit("/", 2)[1:]
            load = name.removeprefix("load=").rsplit("-", 1)[0]
            if int(version) > found.version:
                found = TableState(int(version))
            if int(version) == found.version:
                found.folders.setdefault(None if load == "none" else int(load), folder)
        return found

    def value(self, table: str) -> int | None:
        return self.state(table).value

    def new_folder(self, table: str, value: int | None, fresh: bool = False) -> str:
        """Where to write the load ``value`` of ``table``; ``fresh`` starts the next version with it."""
        version = self.state(table).version + fresh
        return f"{self.root}/{table}/{version:06d}/load={'none' if value is None else int(value)}-{uuid.uuid4().hex[:12]}"

    # -- writes -------------------------------------------------------------------
    def append(self, table: str, df: DataFrame, value: int) -> bool:
        """Add ``df`` as the load ``value``; skipped (False) when the table holds that load."""
        if value in self.state(table).values:
            return False
        df.write.parquet(self.new_folder(table, value))
        return True

    def replace(self, table: str, df: DataFrame, value: int | None = None) -> None:
        """Write ``df`` as the whole table, as of the load ``value``."""
        df.write.parquet(self.new_folder(table, value, fresh=True))

    def reset(self, table: str) -> None:
        """Empty the table (older folders stay on disk, outside the table)."""
        fs.create_empty(self.spark, f"{self.new_folder(table, None, fresh=True)}/{COMPLETE}")

    def apply(self, table: str, rows: DataFrame, is_open: Column, value: int, fresh: bool = False) -> None:
        """Add what the load ``value`` made of the open rows: ``rows``, of which ``is_open`` can still change.

        They take the place of all open rows so far. ``fresh`` makes them the whole table.
        """
        rows.withColumn(OPEN, is_open).write.partitionBy(OPEN).parquet(self.new_folder(table, value, fresh))

    # -- reads --------------------------------------------------------------------
    def read(self, table: str, schema: StructType, seed: DataFrame | None = None) -> DataFrame:
        """All rows of the table; ``seed`` stands for it until its first write."""
        st = self.state(table)
        if not st.exists:
            return seed if seed is not None else self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*st.folders.values())

    def parts(self, table: str, schema: StructType, is_open: Column,
              seed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """(rows that stay as they are, open rows) of a table written by :meth:`apply`.

        Every load's fixed rows count, and the open rows of the last one. ``seed`` holds the rows from
        before the first load.
        """
        st = self.state(table)
        seed = self.spark.createDataFrame([], schema) if seed is None or st.replaced else seed.select(*schema.names)
        if not st.exists:
            return seed.where(~is_open), seed.where(is_open)
        fixed = self._part(list(st.folders.values()), schema).where(f"not {OPEN}").drop(OPEN)
        return seed.where(~is_open).unionByName(fixed), self.newest(table, schema, only_open=True)

    def newest(self, table: str, schema: StructType, only_open: bool = False) -> DataFrame:
        """The rows that the last :meth:`apply` wrote, or the open ones of them."""
        st = self.state(table)
        rows = self._part([st.folders[st.value]] if st.values else [], schema)
        return (rows.where(OPEN) if only_open else rows).drop(OPEN)

    def _part(self, folders, schema: StructType) -> DataFrame:
        whole = StructType([*schema.fields, StructField(OPEN, BooleanType())])
        if not folders:
            return self.spark.createDataFrame([], whole)
        version = next(iter(folders)).rsplit("/", 1)[0]
        return self.spark.read.schema(whole).option("basePath", version).parquet(*folders).select(*whole.names)
