"""Near-duplicate documents by b-bit MinHash, confirmed on whole sets of word shingles.

Each distinct set of shingles gets the minima of many hash functions.  Bands of
minima propose candidates: sets that agree on a whole band share a bucket.  Of
every minimum one bit is kept, packed into a short signature, and two signatures
estimate a similarity by counting equal bits, less those that agree by chance.
What the estimate leaves together is compared on the full sets, worked out from
the texts once more.

No step lists all pairs of a group.  Members are compared with one of them at a
time, and what has been joined to the largest part is not taken up again; large
groups are dealt into tiles, and every two tiles meet in a task.

Defined results: a text with fewer words than a shingle has one shingle of all
its words; a text without words (null, empty, blanks) has an empty set and is
linked with nothing; repeated rows share a group; a group is named after its
smallest id, null ids last; other columns do not matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.components import connected_components
from campuspulse.llm.text import cut_lineage, read_table
from campuspulse.session import run_dir

#: Sets at the least similarity share no bucket with a chance of 7 in 10**10, at 0.85 and these numbers.
BANDS, ROWS = 36, 5
SIGNATURE_BYTES = -(-BANDS * ROWS // 64) * 8
#: Chance that the estimate parts two sets of the least similarity.
MISSED = 1e-9
#: Most members of a bucket, and shingles of a group, in one tile; two tiles are compared in one task.
TILE_MEMBERS, TILE_SHINGLES = 50_000, 2_000_000
#: Most groups whose texts are looked up by a copy on every executor; with more, the texts are shuffled to them.
TEXTS_COPIED = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_set(text: bytes, shingle_words: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(shingle_words, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = (total + hashes[k:len(words) - width + 1 + k]) * _STEP
        total ^= total >> np.uint64(29)
    return np.unique(_mixed(total))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set under each function."""
    parts = [(shingles[k:k + 1024, None] * _FACTORS).min(axis=0) for k in range(0, len(shingles), 1024)]
    return np.min(parts, axis=0) >> np.uint64(32)


@cache
def least_equal_bits(similarity: float, bits: int = BANDS * ROWS) -> int:
    """Fewest equal bits that sets of this similarity show but for a chance of ``MISSED``: by chance, half of the rest agree."""
    equal, below = (1 + similarity) / 2, 0.0
    for k in range(bits + 1):
        below += comb(bits, k) * equal**k * (1 - equal) ** (bits - k)
        if below > MISSED:
            return k
    return bits


def spanning_links(size: int, near: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join whatever ``near`` (a member's mark for each other one) links, directly or over others.

    A few members are compared with all others to find the largest part.  From then on only members outside it are:
    two that never were then both belong to it.
    """
    label, links = np.arange(size), []

    def compare(one: int) -> None:
        for part in np.unique(label[near(one) & (label != label[one])]):
            links.append((one, int(np.flatnonzero(label == part)[0])))
            label[label == part] = label[one]

    tried = min(size, 8)
    for one in range(tried):
        compare(one)
        if (label == label[0]).all():
            return links
    main = int(np.bincount(label).argmax())
    for one in range(tried, size):
        if label[one] != label[main]:
            compare(one)
    return links


def _tiles(parts: Column, member: Column) -> Column:
    """The pairs of tiles (as one number) in which a member of a group of so many parts is compared."""
    own = F.pmod(F.xxhash64(member), parts)
    return F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1),
                                 lambda other: F.least(own, other) * parts + F.greatest(own, other)))


def _marks(docs: DataFrame, shingle_words: int) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sizes, names, bits, bands = [], [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text or b"", shingle_words)
                low = minima(shingles) if len(shingles) else np.zeros(BANDS * ROWS, dtype=np.uint64)
                sizes.append(len(shingles))
                names.append(xxh3_128_digest(shingles.tobytes()))
                bits.append(np.packbits((low & np.uint64(1)).astype(bool)).tobytes().ljust(SIGNATURE_BYTES, b"\0"))
                bands.append(low.reshape(BANDS, ROWS))
            keys = np.stack(bands)
            total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), keys.shape[:2])
            for k in range(ROWS):
                total = _mixed((total + keys[:, :, k]) * _STEP)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bits, pa.binary()),
                 pa.ListArray.from_arrays(ends, pa.array(total.ravel().view(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "set_id", "bits", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_key", F.col("text").cast("binary").alias("text")).mapInArrow(
        of_batches, f"doc_id {kind}, text_key string, n_shingles long, set_id binary, bits binary, bands array<long>")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that come sorted by ``keys``, as tables of whole groups with the places where groups begin and end."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, np.append(_starts(held, keys), held.num_rows)


def _starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def candidate_links(sets: DataFrame, similarity: float, tile_members: int = TILE_MEMBERS) -> DataFrame:
    """Links (``a``, ``b``) that join all sets (``node``, ``bits``, ``bands``) that share a bucket and look similar."""
    entries = sets.select("node", "bits", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / tile_members)
    met = entries.join(shared, "bucket").select("bucket", "node", "bits", _tiles(parts, F.col("node")).alias("tiles"))
    least = least_equal_bits(similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _groups(batches, ["bucket", "tiles"]):
            nodes, packed = rows["node"].to_numpy(), np.frombuffer(
                b"".join(rows["bits"].to_pylist()), dtype=np.uint64).reshape(rows.num_rows, -1)
            pairs = starts[:-1][np.diff(starts) == 2]
            near = np.bitwise_count(packed[pairs] ^ packed[pairs + 1]).sum(axis=1) <= BANDS * ROWS - least
            links = [np.stack([pairs[near], pairs[near] + 1], axis=1)]
            for start, stop in zip(starts, starts[1:]):
                if stop - start > 2:
                    group = packed[start:stop]
                    found = spanning_links(len(group), lambda one: np.bitwise_count(group ^ group[one]).sum(axis=1) <= BANDS * ROWS - least)
                    links.append(np.array(found, dtype=np.int64).reshape(-1, 2) + start)
            ends = np.concatenate(links)
            yield pa.RecordBatch.from_pydict({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return met.repartition("bucket", "tiles").sortWithinPartitions("bucket", "tiles").mapInArrow(compare, "a long, b long").distinct()


def confirmed_links(members: DataFrame, percent: int, shingle_words: int, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) that join, within each ``root``, the members (``node``, ``text``, ``n_shingles``) whose sets
    have ``percent`` or more of their union in common."""
    parts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / tile_shingles).alias("parts"))
    met = members.join(parts, "root").select("root", "node", F.col("text").cast("binary").alias("text"),
                                             _tiles(F.col("parts"), F.col("node")).alias("tiles"))

    def confirm(group: pa.Table) -> pa.Table:
        nodes, sets = group["node"].to_numpy(), [shingle_set(t.as_py(), shingle_words) for t in group["text"]]
        sizes = np.array([*map(len, sets)])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts, held = np.append(0, np.cumsum(sizes)), np.zeros(len(values), dtype=bool)

        def near(one: int) -> np.ndarray:
            own = codes[starts[one]:starts[one + 1]]
            held[own] = True
            common = np.add.reduceat(held[codes], starts[:-1], dtype=np.int64)
            held[own] = False
            return 100 * common >= percent * (sizes + sizes[one] - common)

        ends = np.array(spanning_links(len(nodes), near), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

    return met.groupBy("root", "tiles").applyInArrow(confirm, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest id that its links reach) of every row."""
    spark, written = docs.sparkSession, run_dir(docs.sparkSession, "minhash")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.md5(text).alias("text_key"))
    _marks(keyed, shingle_words).write.parquet(f"{written}/marks")
    marks = spark.read.parquet(f"{written}/marks")
    # One row per distinct set, with a number of its own that holds from here on.
    marks.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"), F.first("bands").alias("bands")).withColumn(
        "node", F.monotonically_increasing_id()).write.parquet(f"{written}/sets")
    sets = spark.read.parquet(f"{written}/sets")

    likely = cut_lineage(connected_components(cut_lineage(candidate_links(sets, percent / 100))).join(
        sets.select("node", "text_key", "n_shingles"), "node"))
    wanted = F.broadcast(likely) if likely.count() <= TEXTS_COPIED else likely
    texts = keyed.join(wanted.select("text_key"), "text_key", "leftsemi").groupBy("text_key").agg(F.first("text").alias("text"))
    links = cut_lineage(confirmed_links(texts.join(wanted, "text_key"), percent, shingle_words))

    placed = sets.select("set_id", "first_id", "node").join(connected_components(links), "node", "left").select(
        "set_id", "first_id", F.coalesce("root", "node").alias("root"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("set_id", "component_id")
    return marks.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its near-duplicate group, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, base, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
