import hashlib
import random
from collections import Counter

import pytest

from campuspulse.llm import repeats


def expected(texts, length=400):
    """Bytes kept and runs removed, by counting every window."""
    windows = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone, reach = bytearray(len(text)), 0
        for i in range(len(text)):
            if i + length <= len(text) and windows[text[i:i + length]] > 1:
                reach = i + length
            gone[i] = i < reach
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((hashlib.sha256(kept).hexdigest(), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def made_up():
    rng = random.Random(5)
    passages = ["".join(rng.choice("ab cdefgh é\n") for _ in range(2000)) for _ in range(4)]

    def text():
        parts = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(1500)
            parts.append(rng.choice(passages)[start:start + rng.choice([200, 380, 399, 400, 401, 450, 900])])
            parts.append("".join(rng.choice("xyz") for _ in range(rng.choice([0, 1, 3, 50]))))
        return "".join(parts)

    return [(i, text()) for i in range(250)] + [(1000, None), (1001, ""), (None, "a" * 900), (1002, "ab" * 450), (1003, passages[0]),
                                                (1003, passages[0]), (1004, "x" * 399)]


@pytest.mark.parametrize("most_contexts", [2000, 3])
def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch, most_contexts):
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most_contexts)
    rows = made_up()
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, gram string")
    got = [(r.doc.doc_id or -1, hashlib.sha256(r.kept).hexdigest(), r.n_spans) for r in repeats.remove_repeats(docs).collect()]
    wanted = [(i or -1, *x) for (i, _), x in zip(rows, expected([(t or "").encode() for _, t in rows]))]
    assert sorted(got) == sorted(wanted)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_prefix_intervals_of_a_sorted_array():
    words = sorted(["banana", "band", "ban", "bat", "cat", "car", "car"])
    lcp = [0] + [repeats._common(a.encode(), b.encode()) for a, b in zip(words, words[1:])]
    got = {(length, tuple(words[first:last + 1])) for length, first, last in repeats.common_prefix_intervals(lcp)}
    assert got == {(3, ("ban", "banana", "band")), (2, ("ban", "banana", "band", "bat")), (3, ("car", "car")),
                   (2, ("car", "car", "cat"))}


def test_long_texts_are_hashed_in_overlapping_parts(monkeypatch):
    rng = random.Random(1)
    passage = bytes(rng.randrange(256) for _ in range(1200))
    text = bytes(rng.randrange(256) for _ in range(5000)) + passage
    monkeypatch.setattr(repeats, "SLICE", 4096)
    seen = [set(), set()]
    for which, gram, *_ in repeats.anchors_of([text, passage]):
        for i, g in zip(which, gram):
            seen[i].add(int(g))
    assert seen[1] and len(seen[0] & seen[1]) >= len(seen[1]) - 1
