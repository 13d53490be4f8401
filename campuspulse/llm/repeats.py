"""Passages that occur more than once, found with suffix arrays and removed byte by byte.

A byte goes if it lies in a string of ``length`` bytes that starts at any other
place too.  All suffixes of a corpus are too many to sort, so sorting is kept to
where repeats can be:

1. Every window of ``length`` bytes names an anchor, its run of ``gram`` bytes
   with the smallest hash.  Equal windows name the same run at the same offset,
   so repeats meet at anchors, about one in 150 bytes.
2. An anchor's context is all that its windows cover.  A context that occurs
   twice is repeated throughout; this settles copies by counting.
3. Different contexts with the same anchor are repeats with an end in them.
   Their suffixes from the anchor on are sorted, with common-prefix lengths.  A
   scan with a stack gives the tree of common-prefix intervals.  Where the
   members of an interval begin to differ to the left bounds the repeat, which
   gives groups of maximal repeats with all their occurrences.
4. An anchor with very many different contexts (a common line in front of ever
   new text) is not gathered: its windows are counted one by one instead.

Defined results: a null text is empty; texts shorter than ``length`` stay whole;
matches never cross documents; repeated rows are repeats of each other; other
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import cut_lineage, read_table

LENGTH = 400
GRAM = 100
#: Different contexts of one anchor that are sorted together (under 2 MB); more are counted window by window.
MOST_CONTEXTS = 2000
#: Bytes that are hashed at a time.
SLICE = 1 << 19
_POSITION_BITS = 23
ANCHOR = "doc_id long, text_hash long, gram long, context long, low int, high int, at int"
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


# ---- hashes of all windows of a text ---------------------------------------------------------

@lru_cache(2)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    made = []
    for factor in (base, pow(base, -1, 1 << 64)):
        factors = np.full(n, factor, dtype=np.uint64)
        factors[0] = 1
        made.append(np.cumprod(factors, dtype=np.uint64))
    return made[0], made[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class WindowHashes:
    """Hashes of any byte ranges of one buffer, in constant time each."""

    def __init__(self, data: np.ndarray, which: int) -> None:
        values = np.random.default_rng(which).integers(0, 1 << 63, 256, dtype=np.uint64)[data]
        ups, self.downs = _powers(_BASES[which], SLICE + LENGTH + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * ups[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.downs[start])


def _slices(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts in slices to hash together, as (text number, offset, bytes); long ones in parts that overlap."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - LENGTH + 1, 0), SLICE // 2):
            part = text[offset:offset + SLICE // 2 + LENGTH - 1]
            held.append((i, offset, part))
            size += len(part)
            if size >= SLICE // 2 - LENGTH:
                yield held
                held, size = [], 0
    if held:
        yield held


def anchors_of(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, gram hash, context hash, first window, last window, anchor) arrays, one set per slice."""
    wide = LENGTH - GRAM + 1  # grams in a window
    for parts in _slices(texts):
        data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
        sizes = np.array([len(p) for _, _, p in parts])
        ends = np.cumsum(sizes)
        hashes = WindowHashes(data, 0)
        begins = np.arange(len(data) - GRAM + 1)
        grams = hashes.of(begins, begins + GRAM)
        order = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | begins.astype(np.uint64)
        blocks = np.full(-(-len(order) // wide) * wide, np.iinfo(np.uint64).max)
        blocks[:len(order)] = order
        blocks = blocks.reshape(-1, wide)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(data) - LENGTH + 1
        at = (np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n]) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        part = np.repeat(np.arange(len(parts)), sizes)[:n]
        whole = np.arange(n) + LENGTH <= ends[part]
        new = np.ones(n, dtype=bool)
        new[1:] = (at[1:] != at[:-1]) | (part[1:] != part[:-1])
        low = np.nonzero(new & whole)[0]
        last = np.nonzero(whole & np.append(new[1:] | ~whole[1:], True))[0]
        context = WindowHashes(data, 1).of(low, last + LENGTH)
        context ^= _mixed((at[low] - low).astype(np.uint64) * np.uint64(1 << 20) + (last - low).astype(np.uint64))
        which = part[low]
        shift = np.array([offset for _, offset, _ in parts])[which] - (ends - sizes)[which]
        yield (np.array([i for i, _, _ in parts])[which], grams[at[low]].view(np.int64), context.view(np.int64),
               low + shift, last + shift, at[low] + shift)


# ---- the suffixes that share an anchor ----------------------------------------------------------

def _common(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with alike, by halving."""
    same, differ = 0, min(len(a), len(b)) + 1
    while differ - same > 1:
        half = (same + differ) // 2
        if a[same:half] == b[same:half]:
            same = half
        else:
            differ = half
    return same


def common_prefix_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """(common length, first, last) of every interval of a sorted array, inner ones first."""
    stack = [(0, 0)]
    for k, now in enumerate([*lcp[1:], 0], 1):
        first = k - 1
        while stack[-1][0] > now:
            length, first = stack.pop()
            yield length, first, k - 1
        if stack[-1][0] < now:
            stack.append((now, first))


def repeat_groups(lefts: list[bytes], rights: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats around an anchor: how far right they go, and (member, how far left) for all occurrences.

    ``lefts`` are the bytes before the anchor, read backwards.  A member's reach to
    the left is the most it shares with any other member of the interval.
    """
    order = sorted(range(len(rights)), key=rights.__getitem__)
    lcp = [0] + [_common(rights[a], rights[b]) for a, b in zip(order, order[1:])]
    for right, first, last in common_prefix_intervals(lcp):
        if right + max(map(len, lefts)) < length:
            continue
        members = sorted(order[first:last + 1], key=lefts.__getitem__)
        shared = [0, *(_common(lefts[a], lefts[b]) for a, b in zip(members, members[1:])), 0]
        group = [(m, reach) for m, reach in zip(members, map(max, shared, shared[1:])) if reach + right >= length]
        if group:
            yield right, group


def _repeated_windows(group: list[dict]) -> Iterator[tuple[int, int, int, int]]:
    """(gram, context, first, last) windows of the contexts of one anchor that occur in another one too."""
    lefts = [g["bytes"][:g["at"]][::-1] for g in group]
    rights = [g["bytes"][g["at"]:] for g in group]
    for right, members in repeat_groups(lefts, rights):
        for m, left in members:
            at, last = group[m]["at"], len(group[m]["bytes"]) - LENGTH
            low, high = max(0, at - left), min(last, at - (LENGTH - right))
            if low <= high:
                yield group[m]["gram"], group[m]["context"], low, high


# ---- jobs ---------------------------------------------------------------------------------------

def _anchors(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in ANCHOR.split(", ")]
        for batch in batches:
            texts, ids, hashes = batch["bytes"].to_pylist(), batch["doc_id"], batch["text_hash"]
            for which, *columns in anchors_of(texts):
                at = pa.array(which)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), hashes.take(at), *map(pa.array, columns[:2]),
                     *(pa.array(c.astype(np.int32)) for c in columns[2:])], names)

    return docs.select("doc_id", "text_hash", "bytes").mapInArrow(find, ANCHOR)


def _sorted_groups(contexts: DataFrame) -> DataFrame:
    """Windows repeated between contexts of the same anchor, by sorting; groups arrive one after another."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def made(groups: list[list[dict]]) -> pa.RecordBatch:
            rows = [w for g in groups if len(g) > 1 for w in _repeated_windows(g)]
            columns = zip(*rows) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 2 + (pa.int32(),) * 2)],
                                              ["gram", "context", "first", "last"])

        for batch in batches:
            groups = []
            for start in range(0, batch.num_rows, 1000):
                for row in batch.slice(start, 1000).to_pylist():
                    if held and held[0]["gram"] != row["gram"]:
                        groups.append(held)
                        held = []
                    held.append(row)
                yield made(groups)
                groups = []
        yield made([held])

    return contexts.repartition("gram").sortWithinPartitions("gram", "context").mapInArrow(
        scan, "gram long, context long, first int, last int")


def _counted_windows(contexts: DataFrame) -> DataFrame:
    """The same by counting every window; for anchors with too many contexts to sort together."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, context, data in zip(batch["gram"].to_pylist(), batch["context"].to_pylist(), batch["bytes"].to_pylist()):
                data = np.frombuffer(data, dtype=np.uint8)
                at = np.arange(len(data) - LENGTH + 1)
                a, b = (WindowHashes(data, k).of(at, at + LENGTH).view(np.int64) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), gram)), pa.array(np.full(len(at), context)), pa.array(at.astype(np.int32)),
                     pa.array(a), pa.array(b)], ["gram", "context", "first", "a", "b"])

    each = contexts.mapInArrow(windows, "gram long, context long, first int, a long, b long")
    twice = each.groupBy("a", "b").count().filter("count > 1").drop("count")
    return each.join(twice, ["a", "b"]).select("gram", "context", "first", F.col("first").alias("last"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``ranges`` (start, end of bytes, may overlap) of documents with repeats.

    ``docs`` has ``doc_id``, ``text_hash`` and ``bytes``.
    """
    anchors = _anchors(docs)
    shared = anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("context").alias("one"), F.max("context").alias("other"))
    # Written first, as are the repeated contexts below: a join of two tables can split a gram with very many rows, one
    # with a running count cannot.
    shared = cut_lineage(shared.filter("n > 1"))
    hits = cut_lineage(anchors.join(shared.select("gram", (F.col("one") != F.col("other")).alias("differ")), "gram"))
    contexts = cut_lineage(hits.groupBy("gram", "context").agg(
        F.count("*").alias("n"), F.first("differ").alias("differ"),
        F.min(F.struct("doc_id", "text_hash", "low", "high", "at")).alias("one")))
    of_gram = contexts.filter("differ").groupBy("gram").agg(F.count("*").alias("contexts"))
    mixed = contexts.filter("differ").join(of_gram, "gram").select("gram", "context", "contexts", "one.*")
    here = docs.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "bytes")
    mixed = cut_lineage(mixed.join(here, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))).select(
        "gram", "context", "contexts", (F.col("at") - F.col("low")).alias("at"),
        F.expr(f"substring(bytes, low + 1, high - low + {LENGTH})").alias("bytes")))
    parts = _sorted_groups(mixed.filter(F.col("contexts") <= MOST_CONTEXTS)).union(
        _counted_windows(mixed.filter(F.col("contexts") > MOST_CONTEXTS)))
    parts = parts.groupBy("gram", "context").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
    repeated = cut_lineage(contexts.select("gram", "context", (F.col("n") > 1).alias("whole")).join(
        parts, ["gram", "context"], "left").filter("whole or parts is not null"))

    def span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + LENGTH).alias("end"))

    spans = F.when(F.col("whole"), F.array(span(F.col("low"), F.col("high")))).otherwise(
        F.transform("parts", lambda p: span(F.col("low") + p["first"], F.col("low") + p["last"])))
    return hits.join(repeated, ["gram", "context"]).select("doc_id", "text_hash", F.explode(spans).alias("span")).groupBy(
        "doc_id", "text_hash").agg(F.sort_array(F.collect_set("span")).alias("ranges"))


def without_ranges(data: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """What is left of ``data``, and how many separate runs went."""
    kept, done, runs = [], 0, 0
    for start, end in ((r["start"], r["end"]) for r in (() if ranges is None else ranges)):
        if start > done or not runs:
            kept.append(data[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, data[done:]]), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` (a row's columns), ``n_bytes``, ``n_spans`` and ``kept`` (the bytes left) for every row of ``docs``."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))
    found = repeated_ranges(keyed).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "ranges")

    @F.arrow_udf("kept binary, n_spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for data, ranges in batches:
            kept, runs = [], []
            for one, spans in zip(data, ranges):
                left, n = without_ranges(one.as_py(), spans.as_py())
                kept.append(left)
                runs.append(n)
            yield pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    return keyed.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc", F.length("bytes").cast("long").alias("n_bytes"), cut("bytes", "ranges").alias("cut")).select(
        "doc", "n_bytes", "cut.n_spans", "cut.kept")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    return remove_repeats(read_table(spark, base, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
