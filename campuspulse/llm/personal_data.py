"""Personal data in texts: fixed patterns, widened by a conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers.  A linear-chain conditional random field over the shapes of words and
the words around them, fitted on a small labelled table, adds what has the look
of such data but breaks a pattern (a telephone number without ``+`` after
"call", a mistyped card, a number that runs into the next one).
Words without a digit, ``@`` or ``+`` are outside by definition, so they cut
the chain into short runs, and Viterbi decodes all runs of a batch together.

Defined results: a null or empty text has no spans; spans of different kinds
may overlap; added spans never touch a pattern's span; other columns pass
through unchanged.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.labelled_details import Labelled, labelled_table
from campuspulse.llm.text import read_table, text_of

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, found_by: string>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards, so that long words cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything the patterns find, in order."""
    found = [(s, 0, e) for s, e in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


# ---- words and their shapes ---------------------------------------------------------------

_MARK = re.compile(r"[0-9@+]")
_EDGES = ".,;:!?()[]{}<>\"'"
_AS_SPACE = str.maketrans("\t\n\x0b\x0c\r", "     ")
_SHAPE = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"),
                        **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})
N_FEATURES = 1 << 16


def marked_words(text: str) -> list[tuple[int, int, bool]]:
    """Words with a digit, ``@`` or ``+`` as (start, end, follows the previous one directly)."""
    words, spaced, end, m = [], None, -1, _MARK.search(text)
    while m:
        spaced = spaced or text.translate(_AS_SPACE)
        start = spaced.rfind(" ", max(end, 0), m.start()) + 1 or max(end, 0)
        joined = end >= 0 and not spaced[end:start].strip(" ")
        end = spaced.find(" ", m.start())
        end = len(text) if end < 0 else end
        words.append((start, end, joined))
        m = _MARK.search(text, end)
    return words


def _number(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % N_FEATURES


def _shape_features(word: str) -> tuple[int, int, int]:
    word = word.strip(_EDGES.replace("(", "").replace(")", ""))
    shape, digits = word.translate(_SHAPE), re.sub("[^0-9]", "", word)
    valid = "ok" if 12 <= len(digits) <= 19 and passes_luhn(digits) else ""
    return (_number(f"={shape}{valid}"), _number("~" + re.sub(r"(.)\1+", r"\1", shape)),
            _number(f"#{min(len(digits), 20)}{valid}"))


_usual_shape_features = lru_cache(200_000)(_shape_features)


def word_features(word: str) -> tuple[int, int, int]:
    """Numbers of three features: exact shape, shape without run lengths, count of digits.

    The exact shape and the count also tell whether a card's digits have a valid check digit.
    """
    return (_usual_shape_features if len(word) <= 64 else _shape_features)(word)


def _named(word: str) -> str:
    """A neighbouring word as the field sees it: in lower case without punctuation, or ``0`` if it is marked itself."""
    return "0" if _MARK.search(word) else word.strip(_EDGES).lower()


def cue_features(spaced: str, start: int, end: int) -> tuple[int, int, int]:
    """Numbers of the features of the two words before a run and the one after it."""
    cues = []
    for side in ("<", "<<"):
        while start and spaced[start - 1] == " ":
            start -= 1
        first = spaced.rfind(" ", 0, start) + 1
        cues.append(_number(side[0] + _named(spaced[first:start])))
        start = first
    while end < len(spaced) and spaced[end] == " ":
        end += 1
    last = spaced.find(" ", end)
    return cues[0], cues[1], _number(">" + _named(spaced[end:last if last >= 0 else len(spaced)]))


# ---- the random field -------------------------------------------------------------------

class ShapeField:
    """Linear-chain conditional random field; tag 0 is outside, tag k is ``KINDS[k - 1]``."""

    n_tags = len(KINDS) + 1

    def __init__(self) -> None:
        self.shapes = np.zeros((N_FEATURES, self.n_tags))
        self.moves = np.zeros((self.n_tags + 1, self.n_tags + 1))  # the last row starts a run, the last column ends it

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.shapes[features].sum(axis=1)

    @staticmethod
    def steps(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """First word of each run, longest run first, and how many runs reach each step."""
        order = np.argsort(-lengths, kind="stable")
        reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        return (np.cumsum(lengths) - lengths)[order], reach.tolist()

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best tags of all runs: one Viterbi step for every run at once."""
        emitted, (first, reach) = self.scores(features), self.steps(lengths)
        if not reach:
            return np.zeros(0, dtype=int)
        n, move = self.n_tags, self.moves[:-1, :-1]
        best, came = self.moves[-1, :n] + emitted[first], np.zeros(emitted.shape, dtype=np.int8)
        for t, k in enumerate(reach[1:], 1):
            options = best[:k, :, None] + move
            came[first[:k] + t] = options.argmax(axis=1)
            best[:k] = options.max(axis=1) + emitted[first[:k] + t]
        tag, tags = (best + self.moves[:n, -1]).argmax(axis=1), np.zeros(len(emitted), dtype=int)
        for t in range(len(reach) - 1, -1, -1):
            at = first[:reach[t]] + t
            tags[at] = tag[:reach[t]]
            tag[:reach[t]] = came[at, tag[:reach[t]]]
        return tags

    def fit(self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray, rounds: int = 100, rate: float = 0.3,
            decay: float = 1e-4) -> ShapeField:
        """Maximise the likelihood of the tags by adaptive gradient steps over the whole labelled table.

        Features seen once or twice keep no weight, so that chance neighbours teach nothing.
        """
        n, (first, reach) = self.n_tags, self.steps(lengths)
        if not reach:
            return self
        last = first + np.sort(lengths)[::-1] - 1
        inner = np.ones(len(tags), dtype=bool)
        inner[last] = False
        here = np.nonzero(inner)[0]
        seen = np.zeros_like(self.moves)
        np.add.at(seen, (tags[here], tags[here + 1]), 1)
        np.add.at(seen, (n, tags[first]), 1)
        np.add.at(seen, (tags[last], n), 1)
        used, slots, times = np.unique(features, return_inverse=True, return_counts=True)
        slots, shapes = slots.reshape(features.shape), self.shapes[used]
        total = [np.full_like(shapes, 1e-8), np.full_like(self.moves, 1e-8)]

        def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

        for _ in range(rounds):
            emitted, move = shapes[slots].sum(axis=1), self.moves[:n, :n]
            ahead, behind = np.zeros_like(emitted), np.zeros_like(emitted)
            ahead[first] = self.moves[n, :n] + emitted[first]
            for t, k in enumerate(reach[1:], 1):
                ahead[first[:k] + t] = log_sum(ahead[first[:k] + t - 1][:, :, None] + move, 1) + emitted[first[:k] + t]
            behind[last] = self.moves[:n, n]
            for t in range(len(reach) - 1, 0, -1):
                at = first[:reach[t]] + t
                behind[at - 1] = log_sum(move + (emitted[at] + behind[at])[:, None, :], 2)
            whole = np.empty(len(tags))
            for t, k in enumerate(reach):
                whole[first[:k] + t] = log_sum(ahead[first] + behind[first], 1)[:k]
            chance = np.exp(ahead + behind - whole[:, None])
            error = np.eye(n)[tags] - chance
            up = np.stack([np.bincount(slots.ravel(), np.repeat(e, slots.shape[1])) for e in error.T], axis=1)
            up[times < 3] = 0
            expected = np.zeros_like(seen)
            if len(here):
                expected[:n, :n] = np.exp(ahead[here][:, :, None] + move + (emitted + behind)[here + 1][:, None, :]
                                          - whole[here][:, None, None]).sum(axis=0)
            expected[n, :n], expected[:n, n] = chance[first].sum(axis=0), chance[last].sum(axis=0)
            for weights, step, squares in ((shapes, up, total[0]), (self.moves, seen - expected, total[1])):
                step = step - decay * len(tags) * weights
                squares += step ** 2
                weights += rate * step / np.sqrt(squares)
        self.shapes[used] = shapes
        return self


def _runs(texts: list[str]) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Marked words of all texts as (text number, start, end), their features, and the lengths of the runs."""
    words, features, lengths = [], [], []
    for i, text in enumerate(texts):
        marked, k = marked_words(text), 0
        spaced = text.translate(_AS_SPACE) if marked else ""
        while k < len(marked):
            j = k + 1
            while j < len(marked) and marked[j][2]:
                j += 1
            cues = cue_features(spaced, marked[k][0], marked[j - 1][1])
            for start, end, _ in marked[k:j]:
                words.append((i, start, end))
                features.append(word_features(text[start:end]) + cues)
            lengths.append(j - k)
            k = j
    return words, np.array(features, dtype=int).reshape(-1, 6), np.array(lengths, dtype=int)


def fit_field(labelled: list[Labelled]) -> ShapeField:
    """Fit on labelled texts: a word has the kind of the detail it lies in."""
    words, features, lengths = _runs([text for text, _ in labelled])
    tags = np.zeros(len(words), dtype=int)
    for k, (i, start, end) in enumerate(words):
        tags[k] = next((KINDS.index(kind) + 1 for s, kind, e in labelled[i][1] if s < end and start < e), 0)
    return ShapeField().fit(features, lengths, tags)


@lru_cache(1)
def usual_field() -> ShapeField:
    """The field fitted on the made-up labelled table."""
    return fit_field(labelled_table())


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[end - 1] in _EDGES:
        end -= 1
    while start < end and text[start] in _EDGES.replace("(", ""):
        start += 1
    return start, end


def _plausible(kind: int, found: str) -> bool:
    """Whether a decoded run has the parts that its kind cannot lack."""
    digits = sum(map(str.isdigit, found))
    return (0 < found.find("@") < len(found) - 1, found.count(".") == 3 and digits >= 4, 12 <= digits <= 19,
            7 <= digits <= 15)[kind]


def find_spans(texts: list[str], field: ShapeField) -> list[list[tuple[str, int, int, str]]]:
    """(kind, start, end, found by) for each text, by start and kind."""
    found = [[(s, k, e, "pattern") for s, k, e in pattern_spans(t)] if _MARK.search(t) else [] for t in texts]
    words, features, lengths = _runs(texts)
    tags = field.decode(features, lengths)
    run_of = np.repeat(np.arange(len(lengths)), lengths)
    starts = [[s for s, _, _, _ in f] for f in found]
    reach = [list(accumulate((e for _, _, e, _ in f), max)) for f in found]  # furthest end so far
    k = 0
    while k < len(words):
        tag, j = tags[k], k + 1
        while tag and j < len(words) and run_of[j] == run_of[k] and tags[j] == tag:
            j += 1
        if tag:
            i = words[k][0]
            whole = _trimmed(texts[i], words[k][1], words[j - 1][2])
            parts = [whole] if _plausible(tag - 1, texts[i][slice(*whole)]) else [
                _trimmed(texts[i], start, end) for _, start, end in words[k:j]]
            for start, end in parts:
                if _plausible(tag - 1, texts[i][start:end]):
                    before = bisect_left(starts[i], end)
                    if not before or reach[i][before - 1] <= start:
                        found[i].append((start, tag - 1, end, "field"))
        k = j
    return [[(KINDS[k], s, e, by) for s, k, e, by in sorted(f)] for f in found]


def personal_spans(text: Column, field: ShapeField) -> Column:
    """All spans of a text, in code points, end exclusive."""

    @F.pandas_udf(SPANS)
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "found_by")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in f] for f in find_spans(texts.tolist(), field)], dtype=object)

    return of_batches(text)


def redact(docs: DataFrame, text: str = "text", field: ShapeField | None = None) -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``[email]``; overlapping spans become one.

    ``field`` may be one fitted on labelled texts of your own.
    """
    field = field or usual_field()

    @F.pandas_udf("string")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = [t or "" for t in texts]
            out = []
            for original, t, spans in zip(texts, whole, find_spans(whole, field)):
                parts, done = [], 0
                for kind, start, end, _ in spans:
                    if start >= done:
                        parts += [t[done:start], f"[{kind}]"]
                    done = max(done, end)
                out.append("".join([*parts, t[done:]]) if spans else original)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text, of_batches(text))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, base, "documents")
    found = docs.select("doc_id", personal_spans(text_of(), usual_field()).alias("found"))
    fixed = F.filter("found", lambda s: s["found_by"] == "pattern")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
