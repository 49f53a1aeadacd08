"""File moves and listings through the cluster's Hadoop file system.

Used for the few steps that act on whole files rather than rows: naming
exported files and archiving loaded ones. Paths may use any scheme the
cluster's Hadoop configuration knows (``file:``, ``hdfs:``, object stores).
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import SparkSession

#: Moves under way at once; each is one short request to the file system.
MOVERS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (creating the target folder); False when ``src`` is gone."""
    return move_all(spark, [(src, dst)]) == 1


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> int:
    """Move many files, each ``(src, dst)`` as :func:`move` does, several at a time; returns how many were moved.

    All sources are in one file system. ``moves`` is read in parts, so it may be longer than memory holds.
    """
    fs, path, made = None, spark.sparkContext._jvm.org.apache.hadoop.fs.Path, set()

    def one(pair: tuple[str, str]) -> bool:
        src, dst = path(pair[0]), path(pair[1])
        if not fs.exists(src):
            return False
        folder = pair[1].rsplit("/", 1)[0]
        if folder not in made:
            fs.mkdirs(dst.getParent())
            made.add(folder)
        return bool(fs.rename(src, dst))

    moved = 0
    with ThreadPoolExecutor(MOVERS) as pool:
        for part in batched(moves, 10_000):
            fs = fs or _fs(spark, part[0][0])[0]
            moved += sum(pool.map(one, part))
    return moved


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly inside ``folder`` whose name ends with ``suffix``."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders directly inside ``folder``."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, with the folders above it."""
    fs, p, _ = _fs(spark, path)
    fs.create(p, False).close()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``, sorted by name."""
    fs, p, _ = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(p) or [])
