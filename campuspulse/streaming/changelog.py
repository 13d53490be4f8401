"""Per-batch changelog tables written from ``foreachBatch``, merged as they grow.

Each micro-batch writes its rows to ``<table>/batch_id=<n>`` with overwrite, so
a batch replayed after a failure replaces its own earlier attempt and nothing is
counted twice.  Readers keep, per key, the rows of the newest batch that wrote
the key.

A running job merges its folders: whenever ``FAN`` of one size have come
together, their newest rows are written as one folder of the next size, so a
table is read from a few folders however many batches it has seen.  A merged
folder counts from the moment its success mark is there, in one step; until then,
and if the job stops before, the folders that it stands for are read.  Of those,
a job later deletes the ones it has written itself in the same run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuspulse.sources.stored import file_system, folders, is_complete

#: Folders of one size that are merged into one of the next.
FAN = 32


class Piece(NamedTuple):
    """A folder with the newest rows of the batches ``first`` to ``last``; of size 0 if it is a single batch."""
    size: int
    first: int
    last: int
    path: str


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches that have a folder of their own."""
    return sorted(int(name.split("=", 1)[1]) for name in folders(spark, table) if name.startswith("batch_id="))


def pieces(spark: SparkSession, table: str) -> list[Piece]:
    """The folders that together hold every batch once, largest first where one contains another, in order of batches."""
    merged = [Piece(*map(int, found.groups()), f"{table}/_merged/{name}") for name in folders(spark, f"{table}/_merged")
              if (found := re.fullmatch(r"(\d+)-(\d+)-(\d+)-\w+", name))]
    taken: list[Piece] = []
    for piece in sorted(merged, key=lambda p: (-p.size, p.first, p.path)):
        if all(piece.last < t.first or piece.first > t.last for t in taken) and is_complete(spark, piece.path):
            taken.append(piece)
    alone = [Piece(0, b, b, batch_path(table, b)) for b in batch_ids(spark, table)
             if not any(t.first <= b <= t.last for t in taken) and is_complete(spark, batch_path(table, b))]
    return sorted(taken + alone, key=lambda p: p.first)


def read_pieces(spark: SparkSession, table: str, parts: Sequence[Piece]) -> DataFrame:
    """Rows of some folders, with the ``batch_id`` that wrote them."""
    merged, alone = [p.path for p in parts if p.size], [p.path for p in parts if not p.size]
    frames = [spark.read.parquet(*merged)] if merged else []
    if alone:
        rows = spark.read.option("basePath", table).parquet(*alone)
        frames.append(rows.withColumn("batch_id", F.col("batch_id").cast("long")))
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1], allowMissingColumns=True)


def read_all(spark: SparkSession, table: str) -> DataFrame:
    """Every row that is still held; rows of merged batches are the newest of their key."""
    parts = pieces(spark, table)
    if not parts:
        raise ValueError(f"nothing has been written to {table} yet")
    return read_pieces(spark, table, parts)


def read_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(batch_path(table, batch_id))


def newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key, for logs where a batch writes a key once."""
    others = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*others, "batch_id"), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def read_latest(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows of the newest batch per key (all of that batch's rows for the key)."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return read_all(spark, table).withColumn("_newest", newest).filter(F.col("batch_id") == F.col("_newest")).drop("_newest")


class MergedLog:
    """Writes a running job's batches to a changelog table and merges its folders; a batch writes each key once."""

    def __init__(self, spark: SparkSession, table: str, keys: Sequence[str], fan: int = FAN,
                 fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """``fold`` says which rows count, where it isn't the newest of each key."""
        self.spark, self.table, self.fan = spark, table, fan
        self.fold = fold or partial(newest_rows, keys=keys)
        self.parts = pieces(spark, table)
        self.made: set[str] = set()       # folders written by this object
        self.replaced: list[str] = []     # those that a merged folder stands for since the last merge

    def holds(self, batch_id: int, merged_only: bool = False) -> bool:
        return any(p.first <= batch_id <= p.last for p in self.parts if p.size or not merged_only)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch; a batch that is already part of a merged folder is not written again."""
        if self.holds(batch_id, merged_only=True):
            return
        write_batch(df, self.table, batch_id)
        path = batch_path(self.table, batch_id)
        self.made.add(path)
        self.parts = [p for p in self.parts if p.path != path] + [Piece(0, batch_id, batch_id, path)]
        self._merge()

    def _merge(self) -> None:
        replaced: list[str] = []
        while len(last := self._last_of_one_size()) >= self.fan:
            path = f"{self.table}/_merged/{last[0].size + 1}-{last[0].first}-{last[-1].last}-{uuid.uuid4().hex[:12]}"
            self.fold(read_pieces(self.spark, self.table, last)).write.parquet(path)
            self.made.add(path)
            self.parts = self.parts[:-len(last)] + [Piece(last[0].size + 1, last[0].first, last[-1].last, path)]
            replaced += [p.path for p in last]
        if replaced:  # readers that began before the previous merge are done by now
            for path in self.replaced:
                fs, jpath = file_system(self.spark, path)
                fs.delete(jpath, True)
            self.replaced = [path for path in replaced if path in self.made]

    def _last_of_one_size(self) -> list[Piece]:
        run: list[Piece] = []
        for piece in reversed(self.parts):
            if run and piece.size != run[0].size:
                break
            run.insert(0, piece)
        return run
