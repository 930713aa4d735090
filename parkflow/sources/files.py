"""Files that executors open themselves, in any store that Spark also reaches."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileStore:
    """A folder and how to reach it; small and picklable, so tasks can carry it."""

    root: str
    object_store: dict | None = field(default=None)

    def open(self) -> tuple[pafs.FileSystem, str]:
        """The file system and the folder's path in it."""
        if self.object_store is not None:
            return pafs.S3FileSystem(**self.object_store), self.root.split("://", 1)[1].rstrip("/")
        if "://" in self.root or self.root.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(self.root.replace("file:///", "file:/").replace("file:/", "file:///"))
            return fs, base.rstrip("/")
        return pafs.LocalFileSystem(), self.root.rstrip("/")


def file_store(spark: SparkSession, root: str) -> FileStore:
    """The store of ``root``; for ``s3a://`` with the session's endpoint and keys."""
    scheme = root.split("://", 1)[0].lower() if "://" in root else ""
    if scheme not in ("s3", "s3a", "s3n"):
        return FileStore(root)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    options = {
        "access_key": conf.get("fs.s3a.access.key"),
        "secret_key": conf.get("fs.s3a.secret.key"),
        "session_token": conf.get("fs.s3a.session.token"),
        "region": conf.get("fs.s3a.endpoint.region"),
    }
    endpoint = conf.get("fs.s3a.endpoint")
    if endpoint:
        options["endpoint_override"] = endpoint.split("://")[-1]
        options["scheme"] = "http" if endpoint.startswith("http://") or conf.get("fs.s3a.connection.ssl.enabled") == "false" else "https"
    return FileStore(root, {k: v for k, v in options.items() if v})
