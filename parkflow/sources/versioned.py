"""Versioned Parquet tables and tables that replace whole dates.

Plain Parquet has no MERGE. A versioned table writes each new state into
its own folder ``<root>/_v/<version>``; a version counts once Spark's
committer has written its ``_SUCCESS`` marker, and readers take the newest
such version, so the previous one stays readable until the new one is
complete. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _new_version() -> str:
    """A folder name that sorts after those of earlier runs."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """See the module. With ``keep``, of the versions written by this object only the newest so many stay."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._own: list[str] = []

    def _versions(self) -> list[str]:
        done = []
        for name in list_children(self.spark, f"{self.root}/_v"):
            if path_exists(self.spark, f"{self.root}/_v/{name}/_SUCCESS"):
                done.append(name)
        return sorted(done)

    def latest_path(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/_v/{versions[-1]}" if versions else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the new version and return it read back from storage."""
        path = f"{self.root}/_v/{_new_version()}"
        df.write.partitionBy(*partition_by).parquet(path)
        self._own.append(path)
        while self.keep and len(self._own) > self.keep:
            fs, old = _fs(self.spark, self._own.pop(0))
            fs.delete(old, True)
        return self.spark.read.schema(df.schema).parquet(path)


class DatedTable:
    """A table in which a run replaces whole dates; no earlier file is touched.

    Every run writes its dates below ``<root>/run=<version>``, partitioned by
    ``date`` and further columns. Readers take each date from the newest
    complete run that covers it, chosen by folder names alone. A run that dies
    on the way is never seen. With ``keep``, only the newest so many copies of a
    date stay among those that this object wrote.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: tuple[str, ...] = ("date",), keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.keep = keep
        self._own: dict[str, list[str]] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """Write one run and return its rows read back; an empty run hides no date."""
        path = f"{self.root}/run={_new_version()}"
        # Rows of one date meet in few tasks, so that the number of files follows the data's size.
        df.hint("rebalance", *self.partition_by).write.partitionBy(*self.partition_by).parquet(path)
        if self.keep:
            self._expire(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _expire(self, path: str) -> None:
        for name in list_children(self.spark, path):
            if name.startswith("date="):
                copies = self._own.setdefault(name, [])
                copies.append(f"{path}/{name}")
                while len(copies) > self.keep:
                    fs, old = _fs(self.spark, copies.pop(0))
                    fs.delete(old, True)

    def read(self, schema: T.StructType, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
        """The table, or only the given dates of it; the files of other dates are not opened."""
        wanted = None if dates is None else {f"date={d or '__HIVE_DEFAULT_PARTITION__'}" for d in dates}
        newest = {}
        for run in list_children(self.spark, self.root):
            folders = list_children(self.spark, f"{self.root}/{run}")
            if "_SUCCESS" in folders:
                newest |= {name: f"{self.root}/{run}/{name}" for name in folders if name.startswith("date=")}
        paths = [path for name, path in newest.items() if wanted is None or name in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*schema.names)


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
