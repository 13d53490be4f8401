"""Tables that jobs keep: refreshed as a whole, or added to, and read by other jobs.

Each write makes a new version in a folder of its own, which counts from the
moment it is complete.  A reader therefore sees the old table or the new one, and
a job may read the table that it replaces.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from hashlib import sha256

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from campuspulse.operators.maintenance import insert_if_absent
from campuspulse.session import shared_dir

#: Versions written by this process; of those, the ones that no reader can still need are deleted.
_MADE: set[str] = set()


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def folders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders (or the files) inside a folder; none if it does not exist."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory() != files]


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder was written to its end."""
    return exists(spark, f"{folder}/_SUCCESS")


class StoredTable:
    """The table kept in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _versions(self) -> list[tuple[int, str]]:
        found = ((re.fullmatch(r"version=(\d+)-\w+", name), f"{self.folder}/{name}") for name in folders(self.spark, self.folder))
        return sorted((int(m[1]), path) for m, path in found if m and is_complete(self.spark, path))

    def read(self) -> DataFrame | None:
        """The newest version; none before the first write."""
        versions = self._versions()
        return self.spark.read.parquet(versions[-1][1]) if versions else None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return it as stored."""
        versions = self._versions()
        path = f"{self.folder}/version={versions[-1][0] + 1 if versions else 0}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        _MADE.add(path)
        for _, old in versions[:-1]:  # readers of the version just replaced may still be at work
            if old in _MADE:
                fs, jpath = file_system(self.spark, old)
                fs.delete(jpath, True)
                _MADE.discard(old)
        return self.spark.read.schema(rows.schema).parquet(path)

    def insert(self, incoming: DataFrame, key: Sequence[str], first: DataFrame | None = None) -> DataFrame:
        """Add the rows whose key is new; stored rows stay as they are.  ``first`` is what the table begins with."""
        stored = self.read()
        if stored is None:
            stored = first if first is not None else incoming.limit(0)
        return self.replace(insert_if_absent(stored, incoming, key))


def kept_table(spark: SparkSession, base: str, name: str) -> StoredTable:
    """A job's own table about the tables of ``base``, under the shared folder."""
    return StoredTable(spark, f"{shared_dir(spark)}/tables/{sha256(base.encode()).hexdigest()[:16]}/{name}")
