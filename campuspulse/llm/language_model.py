"""Score texts with a hashed maximum-entropy language model.

The words are the leaves of a tree of classes, with frequent words near the root.
The chance of a token given the three before it is the product of the chances of
the branches that lead to it, each from a softmax over the branches of a class.
Every common word has its own leaf.  The others share leaves by their last
letters, where each has its share of the corpus counts.  A softmax sums weights
of hashed features (the last word, the last two, and each of the two before the
last alone) on top of the logarithms of plain frequencies.

A row of weights that few tokens have spoken for says little, and most contexts
are rare.  So first steps are short, and in the end every row is drawn towards
zero by the weight of its evidence.  How strongly is chosen on training texts
that the model has not met yet: each task of the last round scores its first
ones with every strength before it learns them.

Counts cover every training text.  The weights are trained by distributed
gradient updates: in each round all tasks start from the same weights, take
steps over their share of the texts, and send back the changes, which are
averaged row by row.  The table of weights, the share of a task and the number of
rounds grow with the training texts.  The table grows with the square root of the
tokens, about as distinct words do, so it can be broadcast; counts of rare words
are joined instead.

Defined results: a null or empty text is its end token alone; a null id counts
as empty text where texts are held out; repeated rows are scored, and learnt,
once each; without training texts every token has the same chance.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import read_table
from campuspulse.session import run_dir

END = b"\n"  # no word holds a line feed
#: Branches of a class, and leaves that words which are not common share.
BRANCHES, TAIL_CLASSES = 16, 16
#: A word that is at least every so many tokens is common: there are no more than this many such words, and every
#: task knows their counts.  The counts of the others are joined.
COMMON_WORDS = 500_000
#: Tokens that are held at a time, and tokens of one gradient step.
TOKENS_HELD, STEP_TOKENS = 400_000, 4096
#: Tokens that are counted at a time: more of them repeat each other, and fewer counts are sent on.
TOKENS_COUNTED = 3_000_000
_PARTS = 64
#: Spreads the sum of a feature and a class over the table of weights.
MIXER = np.uint64(0xC2B2AE3D27D4EB4F)
#: Evidence that every row begins with: it keeps the first steps short.
LEAST_SPENT = np.float32(1)
#: How much evidence halves a row's weights: the strengths to choose from, and the tokens of a task that are scored for it.
STRENGTHS, TRIAL_TOKENS = (0.0, 1.0, 3.0, 10.0, 30.0), 40_000


class Vocabulary:
    """Corpus counts and the tree of classes; bounded by ``COMMON_WORDS``.

    ``tail_mass`` has for each shared leaf its tokens and words, and one unknown word.  Leaves are numbered: first the
    common words, then the shared ones.
    """

    def __init__(self, common: dict[bytes, int], n_tokens: int, n_words: int, tail_mass: np.ndarray) -> None:
        self.n_tokens, self.n_words, self.tail_mass = n_tokens, n_words, tail_mass
        words = sorted(common)
        self.leaves = {w: k for k, w in enumerate(words)}
        self.counts = np.array([common[w] for w in words] + [-1] * TAIL_CLASSES)
        self.paths, self.bias = class_tree([*(common[w] for w in words), *tail_mass.tolist()])
        self.depths = (self.paths >= 0).sum(axis=1)


def class_tree(sizes: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Huffman tree over leaves of the given sizes.

    Returns the way from each leaf to the root as ``class * BRANCHES + branch``, filled up with -1, and for each class
    the logarithms of its branches' sizes, the largest of which is zero.
    """
    n = len(sizes)
    heap = [(size, k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    steps, bias = [-1] * n, []
    take = 2 + (n - 2) % (BRANCHES - 1)  # the lowest class may have fewer branches, so that all others are full
    while len(heap) > 1:
        below = [heapq.heappop(heap) for _ in range(take)]
        for branch, (_, k) in enumerate(below):
            steps[k] = len(bias) * BRANCHES + branch
        bias.append([math.log(size / below[-1][0]) for size, _ in below] + [-math.inf] * (BRANCHES - take))
        heapq.heappush(heap, (sum(size for size, _ in below), len(steps)))
        steps.append(-1)
        take = BRANCHES
    up, at, paths = np.array(steps, dtype=np.int32), np.arange(n), []
    while (up[at] >= 0).any():
        paths.append(up[at])
        at = np.where(up[at] >= 0, n + up[at] // BRANCHES, at)
    return np.stack(paths, axis=1), np.array(bias, dtype=np.float32)


def tail_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % TAIL_CLASSES


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of texts of bytes, A-Z in lower case; blanks at the ends of a text leave empty words."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string()))).cast(pa.list_(pa.binary()))


class Tokens:
    """The tokens of some texts as arrays."""

    def __init__(self, texts: list[bytes] | pa.Array, known: Vocabulary) -> None:
        split = split_words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary()))
        numbered = split.flatten().dictionary_encode()
        dictionary = pa.concat_arrays([numbered.dictionary, pa.array([END], pa.binary())])
        seen = dictionary.to_numpy(zero_copy_only=False).tolist()
        number, of = numbered.indices.to_numpy(), np.repeat(np.arange(len(split)), split.value_lengths().to_numpy())
        full = np.nonzero(number != numbered.dictionary.index(b"").as_py())[0]
        number, of = number.take(full), of.take(full)
        lengths = np.bincount(of, minlength=len(split)) + 1
        at = np.full(len(number) + len(split), len(seen) - 1, dtype=np.int32)
        at[np.arange(len(number)) + of] = number  # the end of each text stays free
        self.words = pa.DictionaryArray.from_arrays(at, dictionary)
        self.text = np.repeat(np.arange(len(split)), lengths)
        place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        leaves = np.fromiter(map(known.leaves.get, seen, repeat(-1)), dtype=np.int64, count=len(seen))
        endings = pc.binary_slice(dictionary, -2).dictionary_encode()
        shared = np.array([tail_class(ending) for ending in endings.dictionary.to_pylist()]).take(endings.indices.to_numpy())
        leaves = np.where(leaves < 0, len(known.leaves) + shared, leaves)
        self.leaf = leaves.take(at)
        self.count = known.counts.take(self.leaf)  # -1 for words that are not common
        hashes = np.fromiter(map(zlib.crc32, seen), dtype=np.uint64, count=len(seen)).take(at)
        back = [np.where(place >= k, np.roll(hashes, k), np.uint64(k)) for k in (1, 2, 3)]
        self.features = np.stack([_spread(x, k) for k, x in enumerate(
            (back[0], back[0] * np.uint64(31) + back[1], back[1], back[2]), 1)]) * MIXER


def _spread(x: np.ndarray, kind: int) -> np.ndarray:
    x = (x + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _row_sums(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(sizes @ np.ones(sizes.shape[1], dtype=np.float32), 1e-30)


class MaxEntModel:
    """One table of weights for the features of all classes; ``spent`` sums squared gradients per row for adaptive steps."""

    def __init__(self, known: Vocabulary, weights: np.ndarray) -> None:
        self.known, self.weights = known, weights
        self.spent = np.full(len(weights), LEAST_SPENT, dtype=np.float32)
        self.speaker = np.empty(len(weights), dtype=np.int32)
        self.factors: tuple[np.ndarray, np.ndarray] | None = None

    def _choices(self, tokens: Tokens) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For the tokens of each step, every choice of a branch: its token, rows of weights (one for each feature), class and branch."""
        bits = np.uint64(64 - (len(self.weights) - 1).bit_length())
        for k in range(0, len(tokens.words), STEP_TOKENS):
            part = slice(k, min(k + STEP_TOKENS, len(tokens.words)))
            paths = self.known.paths.take(tokens.leaf[part], axis=0)
            of = np.repeat(np.arange(len(paths)), self.known.depths.take(tokens.leaf[part]))
            steps = paths[paths >= 0]
            of_class = steps // BRANCHES
            branch = steps - of_class * BRANCHES
            rows = tokens.features[:, part].take(of, axis=1)
            rows += of_class.astype(np.uint64) * MIXER
            rows >>= bits
            yield part, of, rows.view(np.int64), of_class, branch

    def drawn_in(self, evidence: np.ndarray, strength: float) -> MaxEntModel:
        """The model with each row of weights as strong as its evidence allows."""
        return MaxEntModel(self.known, self.weights * (evidence / np.maximum(evidence + strength, 1e-12)).astype(np.float32)[:, None])

    def chances(self, rows: np.ndarray, of_class: np.ndarray) -> np.ndarray:
        logits = self.known.bias.take(of_class, axis=0)
        for column in rows:
            logits += self.weights.take(column, axis=0)
        if logits.size and logits.max() > 80:  # the largest bias is zero and weights stay small: nothing overflows below
            np.minimum(logits, 80, out=logits)
        np.exp(logits, out=logits)
        logits /= _row_sums(logits)[:, None]
        return logits

    def learn(self, tokens: Tokens, rate: float) -> None:
        self.factors = None
        whole_rows = self.weights.view(f"V{self.weights[0].nbytes}")[:, 0]  # set in one piece each
        for _, of, rows, of_class, branch in self._choices(tokens):
            error = self.chances(rows, of_class)
            choices = np.arange(len(of), dtype=np.int32)
            error.reshape(-1)[choices * BRANCHES + branch] -= 1
            for column in rows:
                at, slope = self._sum_by_row(column, choices, error)
                spent = self.spent.take(at) + np.einsum("ij,ij->i", slope, slope) / BRANCHES
                self.spent[at] = spent
                slope *= (rate / np.sqrt(spent))[:, None]
                np.subtract(self.weights.take(at, axis=0), slope, out=slope)
                whole_rows[at] = slope.view(whole_rows.dtype)[:, 0]

    def _sum_by_row(self, rows: np.ndarray, choices: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different rows of weights, and for each the sum of its choices' errors.

        One choice speaks for each row, and only the others are added to it: most contexts are met once in a step.
        """
        self.speaker[rows] = choices
        speaker = self.speaker.take(rows)
        speaks = speaker == choices
        first, others = np.nonzero(speaks)[0], np.nonzero(~speaks)[0]
        slope = error.take(first, axis=0)
        place = (np.cumsum(speaks) - 1).take(speaker.take(others))
        pairs = np.complex64  # adds two numbers at a time
        into = place[:, None] * (BRANCHES // 2) + np.arange(BRANCHES // 2)
        np.add.at(slope.view(pairs).reshape(-1), into.reshape(-1), error.view(pairs).take(others, axis=0).reshape(-1))
        return rows.take(first), slope

    def score(self, tokens: Tokens) -> np.ndarray:
        """Log10 chance of each token; for one that is not common without its own count, which is added as log10(count + 1)."""
        out = np.empty(len(tokens.words))
        if self.factors is None:  # the weights stay as they are now: their exponentials are taken once, and multiplied
            self.factors = np.exp(np.clip(self.weights, -20, 20)), np.exp(self.known.bias)
        factors, sizes = self.factors
        for part, of, rows, of_class, branch in self._choices(tokens):
            size = sizes.take(of_class, axis=0)
            for column in rows:
                size *= factors.take(column, axis=0)
            chance = size.reshape(-1).take(np.arange(len(of)) * BRANCHES + branch) / _row_sums(size)
            out[part] = np.bincount(of, weights=np.log(np.maximum(chance, 1e-30, dtype=np.float64)))
        out /= math.log(10)
        tail = np.nonzero(tokens.count < 0)[0]
        out[tail] -= np.log10(self.known.tail_mass[tokens.leaf[tail] - len(self.known.leaves)])
        return out


def _held(texts: pa.RecordBatch, most: int = TOKENS_HELD) -> Iterator[pa.RecordBatch]:
    """The rows of ``texts`` (with ``bytes``) in parts of about ``most`` tokens."""
    first, size = 0, 0
    for k, length in enumerate(pc.binary_length(texts["bytes"]).to_pylist(), 1):
        size += length // 6 + 1
        if size >= most or k == len(texts):
            yield texts.slice(first, k - first)
            first, size = k, 0


# ---- jobs ---------------------------------------------------------------------------------------

def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all rows of ``texts`` (``bytes``), end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([END], pa.binary()), pa.array([len(batch)], pa.int64())], ["word", "n"])
            for part in _held(batch, TOKENS_COUNTED):
                found = split_words(part["bytes"]).flatten().value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"]).filter(pc.not_equal(found.field(0), b""))

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gather_vocabulary(counts: DataFrame) -> Vocabulary:
    """The common words, all sums, and the mass of each leaf that other words share."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.length("word") <= 200) & (F.col("n") * COMMON_WORDS >= n_tokens)
    common = {bytes(r["word"]): r["n"] for r in counts.filter(frequent).collect()}
    ending = F.when(F.length("word") > 2, F.expr("substring(word, -2, 2)")).otherwise(F.col("word"))
    mass = np.ones(TAIL_CLASSES)
    for r in counts.filter(~frequent).groupBy(F.pmod(F.crc32(ending), F.lit(TAIL_CLASSES)).alias("k")).agg(F.sum(F.col("n") + 1).alias("m")).collect():
        mass[r["k"]] += r["m"]
    return Vocabulary(common, n_tokens, n_words, mass)


def training_plan(n_tokens: int, n_common: int) -> tuple[int, int, int]:
    """Rows of the table of weights, rounds, and tasks of a round.

    A task learns 16 tokens for each row before it sends its changes, so what is sent is a small part of the texts.
    """
    rows = 1 << (max(n_common, int(24 * math.sqrt(n_tokens)), 1 << 17) - 1).bit_length()
    tasks = -(-n_tokens // (16 * rows))
    rounds = max(2, tasks.bit_length() - 1)
    return rows, rounds, max(1, -(-tasks // rounds))


def _sum_changes(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), dtype=np.float32).astype(np.float64) for x in group["sums"])
    return group.slice(0, 1).select(["part"]).append_column("sums", pa.array([total.astype(np.float32).tobytes()]))


def train(texts: DataFrame, known: Vocabulary, rate: float = 0.25) -> MaxEntModel:
    """Every row of ``texts`` (``bytes``) is learnt once, in one of the rounds."""
    table_rows, rounds, tasks = training_plan(known.n_tokens, len(known.leaves))
    spark = texts.sparkSession
    words, weights = spark.sparkContext.broadcast(known), np.zeros((table_rows, BRANCHES), dtype=np.float32)
    evidence, trials = np.zeros(table_rows, dtype=np.float32), np.zeros(len(STRENGTHS))
    for turn in range(rounds):
        last_turn = turn == rounds - 1
        shared = spark.sparkContext.broadcast((weights, evidence if last_turn else None))

        def steps(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start, known_evidence = shared.value
            model, seen = MaxEntModel(words.value, start.copy()), 0
            for batch in batches:
                if last_turn and not seen and len(batch):
                    unmet = Tokens(next(_held(batch, TRIAL_TOKENS))["bytes"], words.value)
                    logs = [model.drawn_in(known_evidence, strength).score(unmet).sum() for strength in STRENGTHS]
                    yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([np.array(logs, dtype=np.float32).tobytes()])],
                                                     ["part", "sums"])
                for part in _held(batch):
                    model.learn(Tokens(part["bytes"], words.value), rate)
                seen += len(batch)
            if not seen:
                return
            edges = np.linspace(0, len(model.weights), _PARTS + 1).astype(int)
            for part, (first, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                trust = (model.spent[first:last] - LEAST_SPENT)[:, None]
                change = np.hstack([(model.weights[first:last] - start[first:last]) * trust, trust])
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([change.tobytes()])], ["part", "sums"])

        mine = texts.filter(F.pmod(F.xxhash64("bytes"), F.lit(rounds)) == turn).select("bytes")
        changes = mine.coalesce(tasks).mapInArrow(steps, "part int, sums binary")
        summed = changes.groupBy("part").applyInArrow(_sum_changes, "part int, sums binary")
        got = {r["part"]: np.frombuffer(r["sums"], dtype=np.float32) for r in summed.collect()}
        trials = got.pop(-1, trials)
        if got:
            sums = np.concatenate([got[k].reshape(-1, BRANCHES + 1) for k in range(_PARTS)])
            weights = weights + sums[:, :-1] / np.maximum(sums[:, -1:], 1e-12)
            evidence = evidence + sums[:, -1]
        shared.unpersist()
    return MaxEntModel(known, weights).drawn_in(evidence, STRENGTHS[int(np.argmax(trials))])


def score_texts(docs: DataFrame, counts: DataFrame, model: MaxEntModel) -> DataFrame:
    """``docs`` (``doc_id``, ``held_out``, ``bytes``) with token counts and both scores instead of the text."""
    spark, known = docs.sparkSession, model.known
    shared = spark.sparkContext.broadcast((known, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MaxEntModel(*shared.value)
        own_logs = np.log10(np.maximum(model.known.counts, 0) + 1.0)
        for batch in batches:
            for part in _held(batch):
                tokens, n = Tokens(part["bytes"], shared.value[0]), len(part)
                counted = tokens.count >= 0
                own = own_logs.take(tokens.leaf)

                def total(values: np.ndarray, of: np.ndarray = tokens.text, n: int = n) -> np.ndarray:
                    return np.bincount(of, weights=values, minlength=n)

                rare = np.nonzero(~counted)[0]
                ends = np.searchsorted(tokens.text[rare], np.arange(n + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), tokens.words.take(pa.array(rare)).dictionary_decode())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(np.bincount(tokens.text, minlength=n)),
                     pa.array(total(counted).astype(np.int64)), pa.array(total(own)),
                     pa.array(total(model.score(tokens))), words],
                    ["doc_id", "held_out", "n_tokens", "n_common", "common_logs", "model_logs", "rare"])

    folder = run_dir(spark, "language-model")
    docs.select("doc_id", "held_out", "bytes").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_common long, common_logs double, model_logs double, rare array<binary>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.hint("shuffle_hash"), "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + logs - F.col("n_tokens") * math.log10(known.n_tokens + known.n_words + 1)).alias("base_score"),
        (F.col("model_logs") + logs).alias("score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 chance of every document, by plain counts and by the model; a seventh of them is held out."""
    remainder: Column = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7))
    docs = read_table(spark, base, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (remainder == 2).alias("held_out"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))
    learnt = docs.filter("not held_out")
    folder = run_dir(spark, "word-counts")
    count_words(learnt).write.parquet(folder)
    counts = spark.read.parquet(folder)
    return score_texts(docs, counts, train(learnt, gather_vocabulary(counts)))
