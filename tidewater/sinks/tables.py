"""Destination writers: append, replace and versioned merge tables.

Parquet cannot be updated in place, and a job must never overwrite the
directory it is reading.  A merged table is therefore a folder of versions
(``v=000001``, ``v=000002``, ...).  A run reads the newest committed version,
writes the merged result into the next version folder and only then writes
that version's ``_COMMITTED`` marker.  A failed or repeated run leaves at most
an uncommitted folder, which readers ignore and the next run writes over.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.schema import common_types

_VERSION = re.compile(r"^v=(\d{6,})$")
MARKER = "_COMMITTED"
#: In a version that stands for all before it, in a table whose versions else only add rows.
WHOLE = "_WHOLE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if it doesn't exist."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _put(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def write_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows; stored rows are untouched.  ``fmt``: parquet or json
    (JSON lines)."""
    df.write.mode("append").format(fmt).save(path)


def write_replace(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table wholesale with this run's rows."""
    df.write.mode("overwrite").format(fmt).save(path)


class VersionedTable:
    """A merged table stored as committed version folders."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        out = []
        for name in folder_names(self.spark, self.path):
            m = _VERSION.match(name)
            if m and _exists(self.spark, f"{self.path}/{name}/{MARKER}"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def folder(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest committed version, or the given one."""
        v = version or self.current_version()
        if v is None:
            return None
        return self.spark.read.parquet(self.folder(v))

    def read_through(self, version: int) -> DataFrame:
        """The rows of all versions up to the given one, of a table whose versions
        hold only what they add, from the last one that replaced all before it.  Older rows
        read newer columns as NULL, and a column whose type changed has the wider one."""
        first = next((v for v in range(version, 1, -1) if _exists(self.spark, f"{self.folder(v)}/{WHOLE}")), 1)
        folders = [self.folder(v) for v in range(first, version + 1)]
        try:
            return self.spark.read.option("mergeSchema", True).parquet(*folders)
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        alike: dict[str, list[str]] = {}
        for folder in folders:
            alike.setdefault(self.spark.read.parquet(folder).schema.json(), []).append(folder)
        parts = [self.spark.read.parquet(*same) for same in alike.values()]
        return reduce(lambda a, b: DataFrame.unionByName(*common_types(a, b), allowMissingColumns=True), parts)

    def position(self) -> int | None:
        """The log position that was committed with the newest version."""
        version = self.current_version()
        if version is None:
            return None
        fs, path, jvm = _fs(self.spark, f"{self.folder(version)}/{MARKER}")
        stream = fs.open(path)
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return int(text) if text else None

    def keep(self, end: int | None, build: Callable[[DataFrame | None, int | None], DataFrame],
             append: bool = False) -> DataFrame:
        """Bring the table up to the log position ``end`` and return it.

        ``build`` gets the table (None at first) and the position that it holds, and
        returns the next version, or only what it adds with ``append``.  Data and position
        are committed together, and a run without anything new changes nothing."""
        held, version, applied = self.read(), self.current_version(), self.position()
        if held is not None and append:
            held = self.read_through(version)
        if held is not None and (end is None or (applied is not None and applied >= end)):
            return held
        version = self.commit(build(held, applied), position=end)
        return self.read_through(version) if append else self.read(version)

    def commit(self, df: DataFrame, after: int | None = None, position: int | None = None,
               whole: bool = False) -> int:
        """Write ``df`` as the next version and mark it committed, with the log position
        that it holds, if given.  With ``whole`` it replaces all versions before it, also for
        :meth:`read_through`.

        With ``after`` it becomes the version after that one, in place of what a
        run that broke off has left there."""
        nxt = ((self.current_version() or 0) if after is None else after) + 1
        target = self.folder(nxt)
        writer = df.write.mode("overwrite")
        (writer.partitionBy(self.partition_by) if self.partition_by else writer).parquet(target)
        if whole:
            _put(self.spark, f"{target}/{WHOLE}", "")
        _put(self.spark, f"{target}/{MARKER}", "" if position is None else str(position))
        return nxt

    def update(self, fn: Callable[[DataFrame | None], DataFrame]) -> int:
        """Commit ``fn(current)`` as the next version."""
        return self.commit(fn(self.read()))


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The current version of a table, or an empty frame shaped like ``like``."""
    cur = VersionedTable(spark, path).read()
    return cur if cur is not None else like.limit(0)


def join_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)
