"""Near-duplicate documents by 64-bit SimHash, compared exactly in tiles.

A fingerprint bit is set if it is set in more than half of the hashes of the
text's word shingles.  Distinct fingerprints are dealt into tiles by their
population count.  Two fingerprints that differ in r bits have population
counts that differ by r at most, so only tiles that close are compared, with
exclusive-or and bit counts in numpy.  Each comparison hands on a spanning
forest of its links and not every pair, so a large group of copies stays small.

Defined results: a text without words (null, empty, blanks) has fingerprint
zero and is linked like any other; repeated rows share a group; a group is
named after its smallest id, null ids last; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.components import connected_components
from campuspulse.llm.text import cut_lineage, read_table, text_of

SEED = 42
#: Most fingerprints of a tile; two tiles are compared in one task.
TILE_ROWS = 32_768


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint as a column of type long."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of_batches(text.cast("binary"))


def _forest(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of two tiles (or within one) as (fingerprint, fingerprint of its group's first), without repeats."""
    nodes = left if right is None else np.concatenate([left, right])
    label, first = np.arange(len(nodes)), 0 if right is None else len(left)
    linked = np.zeros(len(nodes), dtype=bool)
    other = nodes[first:]
    for i in range(0, len(left), 128):
        for j in range(i if right is None else 0, len(other), 2048):
            near = np.bitwise_count(left[i:i + 128, None] ^ other[None, j:j + 2048]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j + first
            new = label[a] != label[b]
            if not new.any():
                continue
            linked[a[new]] = linked[b[new]] = True
            parent: dict[int, int] = {}

            def root(x: int) -> int:
                while (up := parent.get(x, x)) != x:
                    parent[x] = x = parent.get(up, up)
                return x

            for x, y in np.unique(np.stack([label[a[new]], label[b[new]]]), axis=1).T.tolist():
                x, y = root(x), root(y)
                parent[max(x, y)] = min(x, y)
            moved = np.arange(len(nodes))
            for x in list(parent):
                moved[x] = root(x)
            label = moved[label]
    at = np.nonzero(linked)[0]
    return nodes[at], nodes[label[at]]


def close_links(fingerprints: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct values of ``f`` within ``radius`` bits, directly or over others."""
    ones = fingerprints.select("f", F.bit_count("f").alias("ones"))
    sizes = {r["ones"]: -(-r["count"] // tile_rows) for r in ones.groupBy("ones").count().collect()}  # 65 rows at most
    if not sizes:
        return fingerprints.select(F.col("f").alias("a"), F.col("f").alias("b"))
    parts = F.array(*(F.lit(sizes.get(k, 0)) for k in range(65)))
    tile = ones.withColumn("part", F.pmod(F.xxhash64("f"), F.get(parts, F.col("ones"))).cast("int"))

    def meetings(low: Column, high: Column) -> Column:
        """Tiles (population count, part) that this one is compared with."""
        return F.flatten(F.transform(F.sequence(low, high), lambda k: F.transform(
            F.filter(F.sequence(F.lit(0), F.get(parts, k)), lambda p: p < F.get(parts, k)),
            lambda p: F.struct(k.alias("ones"), p.alias("part")))))

    own = F.struct("ones", "part")
    as_left = tile.select("f", F.lit(0).alias("side"), own.alias("x"),
                          F.explode(meetings(F.col("ones"), F.least(F.col("ones") + radius, F.lit(64)))).alias("y"))
    as_right = tile.select("f", F.lit(1).alias("side"),
                           F.explode(meetings(F.greatest(F.col("ones") - radius, F.lit(0)), F.col("ones"))).alias("x"),
                           own.alias("y"))
    pairs = as_left.filter("x <= y").union(as_right.filter("x < y")).select("f", "side", F.struct("x", "y").alias("pair"))

    def compare(group: pa.Table) -> pa.Table:
        f, side = group["f"].to_numpy().view(np.uint64), group["side"].to_numpy()
        same = group["pair"][0]["x"] == group["pair"][0]["y"]
        a, b = _forest(f[side == 0], None if same else f[side == 1], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.groupBy("pair").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                          radius: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash``, ``f`` (fingerprint), ``root`` (its group's smallest fingerprint)
    and ``component_id`` (its group's smallest id)."""
    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                     fingerprint(text_of(text), shingle_words).alias("f")))
    distinct = cut_lineage(marked.groupBy("f").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(cut_lineage(close_links(distinct, radius)))
    placed = distinct.join(roots, distinct["f"] == roots["node"], "left").select(
        "f", "first_id", F.coalesce("root", "f").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(names, "root").select("f", "root", "component_id"), "f")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                         radius: int = 4) -> DataFrame:
    """One document of each group: the one with the smallest id (then the smallest text hash)."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, radius)
    stays = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    stays = stays.select(F.col("first.doc_id").alias("stay_id"), F.col("first.text_hash").alias("stay_hash"))
    kept = keyed.join(stays, keyed["doc_id"].eqNullSafe(stays["stay_id"]) & (keyed["text_hash"] == stays["stay_hash"]), "leftsemi")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("doc.*")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
