"""How two tokenizers cut the same texts: a byte-level vocabulary (A) against a piece vocabulary (B).

Texts are shuffled by their full text, so each distinct one is encoded and
aligned once, whatever the number of its copies.  A text is read with a space
before it, as the piece vocabulary does by itself.  Byte offsets where tokens of
both vocabularies end cut it into groups, and the two tokens that end such a
group are linked.  How often two ids are linked is counted over all texts,
copies included, and every document gets the counts of its links.

Defined results: null and empty texts, and texts that the pieces do not give
back exactly (such as one with a ``▁`` of its own), have no tokens: zeros and an
empty digest; repeated rows count as copies and are all returned; the names of
special tokens inside a text are plain text; other columns do not matter.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import cut_lineage, read_table
from campuspulse.session import run_dir

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that a task aligns at a time; a longer text is taken by itself.
BYTES_HELD = 4_000_000
#: Most id pairs that are copied to every executor; with more, the links are shuffled to their counts instead.
PAIRS_COPIED = 2_000_000

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 ones for
    their own, U+0100 and up for the other bytes in order."""
    visible = [b for b in range(256) if chr(b).isprintable() and b not in b" \xa0"]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Encodes texts with both vocabularies and cuts them where tokens of both end."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)
        with open(piece_file, "rb") as file:
            self.piece_model = file.read()
        special, byte = {t["id"] for t in vocabulary["added_tokens"]}, _byte_of_character()
        ids = vocabulary["model"]["vocab"]
        self.tokens = {bytes(map(byte.__getitem__, token)): i for token, i in ids.items() if i not in special}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in vocabulary["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of a byte-level vocabulary must follow the order of its merges")

    def __getstate__(self) -> dict:
        return {"piece_model": self.piece_model, "tokens": self.tokens}

    @cached_property
    def encoder_a(self):
        import tiktoken

        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.tokens, special_tokens={})

    @cached_property
    def encoder_b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        model = self.encoder_b
        return [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of each token of A and of B."""
        a = np.zeros(max(self.tokens.values()) + 1, dtype=np.int64)
        a[list(self.tokens.values())] = [len(token) for token in self.tokens]
        return a, np.array([len(piece) for piece in self.bytes_b])

    @cached_property
    def written(self) -> list[str]:
        """Each id with the mark after it: inside and at the end of a group's A part, then of its B part."""
        a, b = (range(len(x)) for x in self.lengths)
        return [f"{i}{mark}" for ids, marks in ((a, ",|"), (b, ",;")) for i in ids for mark in marks]

    def align(self, texts: list[str]) -> dict[str, list]:
        """Per text its token, group and link counts, digest of groups, linked pairs and how often it links each."""
        spaced = [f" {t}" if t else "" for t in texts]
        pieces = self.encoder_b.encode(texts, num_threads=1)
        whole = [bool(t) and b"".join(map(self.bytes_b.__getitem__, ids)) == t.encode() for t, ids in zip(spaced, pieces)]
        # The byte-level encoder always gives its input back.
        a_ids = [self.encoder_a.encode_to_numpy(t, disallowed_special=()) if ok else () for t, ok in zip(spaced, whole)]
        b_ids = [ids if ok else () for ids, ok in zip(pieces, whole)]
        a_size, b_size = (np.array([*map(len, ids)], dtype=np.int64) for ids in (a_ids, b_ids))
        a = np.concatenate([np.empty(0, dtype=np.int64), *a_ids]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b_ids), dtype=np.int64, count=b_size.sum())

        # All texts of the call stand one after another; both vocabularies cover the same bytes of each.
        a_end, b_end = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends = np.zeros((2, a_end[-1] + 1 if len(a) else 1), dtype=bool)
        ends[0, a_end], ends[1, b_end] = True, True
        a_last, b_last = ends[1, a_end], ends[0, b_end]  # tokens that end a group
        a_at, b_at = np.flatnonzero(a_last), np.flatnonzero(b_last)
        text_of_link = np.repeat(np.arange(len(texts)), a_size)[a_at]
        links = np.bincount(text_of_link, minlength=len(texts))

        # Where each token stands when groups are written out: A's tokens of a group, then B's.
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + np.append(0, b_at + 1)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        codes[np.arange(len(b)) + np.append(a_at + 1, 0)[np.cumsum(b_last) - b_last]] = 2 * (len(self.lengths[0]) + b) + b_last
        stops = np.cumsum(a_size + b_size)
        written = ("".join(map(self.written.__getitem__, codes[stop - size:stop].tolist()))[:-1]
                   for stop, size in zip(stops, a_size + b_size))

        pairs = a[a_at] * len(self.lengths[1]) + b[b_at]
        span = len(self.lengths[0]) * len(self.lengths[1])
        keys, times = np.unique(text_of_link * span + pairs, return_counts=True)
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * span), pa.int32())
        return {"n_a": a_size, "n_b": b_size, "n_groups": links,
                "groups_sha256": [sha256(w.encode()).hexdigest() if w else "" for w in written],
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(keys % span)),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))}


def _slices(sizes: list[int]) -> Iterator[slice]:
    """Consecutive rows of ``BYTES_HELD`` together, or one row."""
    first = held = 0
    for k, size in enumerate(sizes):
        if k > first and held + size > BYTES_HELD:
            yield slice(first, k)
            first, held = k, 0
        held += size
    if sizes:
        yield slice(first, len(sizes))


def align_texts(docs: DataFrame, aligner: Aligner, text: str = "text") -> DataFrame:
    """One row per distinct text that is not empty: ``digest``, ``copies`` and the columns of :meth:`Aligner.align`."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _slices([len(t) for t in texts]):
                yield pa.RecordBatch.from_pydict(
                    {c: batch[c][part.start:part.stop] for c in ("digest", "copies")} | aligner.align(texts[part]))

    distinct = docs.select(F.col(text).alias("text")).filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select("text", F.md5("text").alias("digest"), "copies").mapInArrow(
        of_batches, "digest string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                    "pairs array<long>, times array<long>")


def _links(aligned: DataFrame, *columns: str) -> DataFrame:
    return aligned.select(*columns, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        *columns, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))


def compare_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", byte_file: str | None = None,
                       piece_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Measures of every document, and the counts behind them: ``a_id``, ``b_id``, ``links`` of each linked pair of ids.

    The measures are ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the id of A that is
    linked most with the id of B), ``count_sum`` (the counts of all links) and ``groups_sha256``.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    aligner = Aligner(byte_file or os.path.join(folder, BYTE_FILE), piece_file or os.path.join(folder, PIECE_FILE))
    many, written = len(aligner.lengths[1]), run_dir(spark, "alignment")
    align_texts(docs, aligner, text).write.parquet(f"{written}/texts")
    aligned = spark.read.parquet(f"{written}/texts")

    _links(aligned, "copies").groupBy("pair").agg(F.sum(F.col("times") * F.col("copies")).alias("links")).write.parquet(
        f"{written}/pairs")
    pairs = spark.read.parquet(f"{written}/pairs")
    best = pairs.groupBy((F.col("pair") % many).alias("b_id")).agg(F.max("links").alias("most"))
    counts = pairs.join(best, F.col("pair") % many == F.col("b_id")).select(
        "pair", "links", (F.col("links") == F.col("most")).alias("is_best"))
    counts = F.broadcast(counts) if pairs.count() <= PAIRS_COPIED else counts

    per_text = _links(aligned, "digest").join(counts, "pair").groupBy("digest").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    # Written first: a join of two tables can split the rows of a text with very many copies.
    measured = cut_lineage(aligned.select("digest", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256").join(
        per_text, "digest", "left"))
    of_docs = docs.select(F.col(doc_id).alias("doc_id"), F.md5(text).alias("digest")).join(measured, "digest", "left")
    return (of_docs.select("doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES),
                           F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")),
            pairs.select((F.col("pair") / many).cast("long").alias("a_id"), (F.col("pair") % many).alias("b_id"), "links"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Where the byte-level and the piece vocabulary agree on every document, and how usual its linked ids are."""
    return compare_tokenizers(read_table(spark, base, "documents").select("doc_id", "text"))[0]
