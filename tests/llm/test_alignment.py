import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from campuspulse.llm import alignment

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")

COLUMNS = (*alignment.MEASURES, "groups_sha256")


def tokens_of_both(text):
    """Ids and bytes by the vocabularies' own libraries; none if the bytes are not the text's."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    if not text:
        return [], []
    # Character offsets of byte-level tokens do not tell bytes: write each token's characters as bytes instead.
    byte = alignment._byte_of_character()
    left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
             for i in b.encode(text)]
    assert decoders.ByteLevel().decode([a.id_to_token(i) for i, _ in left]) == " " + text
    whole = (" " + text).encode()
    return (left, right) if all(b"".join(t for _, t in side) == whole for side in (left, right)) else ([], [])


def expected(rows):
    """The measures, by comparing every token of one side with every token of the other."""
    found, counts = [], Counter()
    for _, text in rows:
        sides, ends = tokens_of_both(text), []
        for side in sides:
            at, places = 0, []
            for _, token in side:
                at += len(token)
                places.append(at)
            ends.append(places)
        links = [(i, j) for (i, _), x in zip(sides[0], ends[0]) for (j, _), y in zip(sides[1], ends[1]) if x == y]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(i) for (i, _), x in zip(side, places) if last < x <= end)
                                   for side, places in zip(sides, ends)))
            last = end
        counts.update(links)
        found.append((sides, groups, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {doc_id: (len(s[0]), len(s[1]), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                     sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for (doc_id, _), (s, groups, links) in zip(rows, found)}


TEXTS = [None, "", " ", "Hello world", "Hello world", "hello  world\n\n\tend ", "<|endoftext|> and <s> are text", "a ▁ mark",
         "naïve café, 東京 🙂", "\x00\x7f", "don't 12345 stop", "x" * 700, "Hello world, hello again. " * 40]


def test_measures_match_a_comparison_of_all_tokens(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS copies", "'x' AS digest", "2 AS pair")
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in alignment.compare_tokenizers(docs)[0].collect()}
    assert got == expected(rows)


def test_shuffled_counts_and_small_portions_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    before = sorted(alignment.compare_tokenizers(docs)[0].collect())
    monkeypatch.setattr(alignment, "PAIRS_COPIED", 0)
    assert sorted(alignment.compare_tokenizers(docs.repartition(3))[0].collect()) == before
    aligner = alignment.Aligner(*(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)))
    together, alone = aligner.align([t or "" for t in TEXTS]), [aligner.align([t or ""]) for t in TEXTS]
    assert together["groups_sha256"] == [x["groups_sha256"][0] for x in alone]
    assert together["pairs"].to_pylist() == [x["pairs"][0].as_py() for x in alone]


def test_empty_table_and_counts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert alignment.compare_tokenizers(docs.limit(0))[0].count() == 0
    measures, counts = alignment.compare_tokenizers(docs)
    assert counts.agg({"links": "sum"}).first()[0] == measures.agg({"n_links": "sum"}).first()[0]
