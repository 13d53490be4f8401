"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from campuspulse.llm import personal_data as pd_
from campuspulse.llm.labelled_details import labelled_table
from campuspulse.llm.text import sample_rows

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def expected(text):
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(found)


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(4)
    for alphabet in ("a@.1 +-(2_é9", "1 +-(2.9", "0123456789 -"):
        for _ in range(5000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(45)))
            assert pd_.pattern_spans(text) == expected(text), text


def details():
    rng, texts = random.Random(8), []
    for _ in range(300):
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        address = ".".join(str(rng.randrange(256)) for _ in range(4))
        texts.append(f"call {phone} or write x{rng.randrange(99)}@mail.example.com from {address} in {rng.randrange(1900, 2030)} now")
    return texts


def test_the_field_finds_held_out_details_that_the_patterns_miss():
    held_out = labelled_table(600, seed=99)
    assert not {t for t, _ in held_out} & {t for t, _ in labelled_table()}
    missed = found = wrong = numbers = 0
    for (text, details), spans in zip(held_out, pd_.find_spans([t for t, _ in held_out], pd_.usual_field())):
        fixed = pd_.pattern_spans(text)
        assert [(s, pd_.KINDS.index(k), e) for k, s, e, by in spans if by == "pattern"] == fixed
        for start, kind, end in details:
            if not any(s < end and start < e for s, _, e in fixed):
                missed += 1
                found += any(k == kind and s < end and start < e for k, s, e, _ in spans)
        added = [(s, e) for _, s, e, by in spans if by == "field"]
        numbers += len(pd_.marked_words(text))
        wrong += sum(not any(s < end and start < e for start, _, end in details) for s, e in added)
    assert missed > 300 and found >= 0.9 * missed and wrong <= 0.01 * numbers


def test_neighbouring_words_decide_what_a_number_is():
    texts = ["Call 020 7946 0018 today.", "order 020 7946 0018 today.", "Card 4111 1111 1111 1112 expires soon", "order no. 4111111111111112 left",
             "call +1 (377) 555-0271 10.20.30.40 today",  # the telephone pattern runs on into the address
             "Nothing to see here, in 1984 or 7 of 9.", "", " " * 50 + "1" * 100_000, "x" * 100_000 + "@" + "7 " * 50_000]
    got = pd_.find_spans(texts, pd_.usual_field())
    assert got[0] == [("phone", 5, 18, "field")] and got[1] == [] and got[2] == [("card", 5, 24, "field")] and got[3] == []
    assert ("phone", 5, 22, "field") in got[4] and got[5:] == [[], [], [], []]


def test_a_field_can_be_fitted_on_other_labels():
    """Made-up staff numbers, labelled as cards."""
    own = [(f"staff 77-{i:03d}-000000000 came in {2000 + i % 30}", [(6, "card", 22)]) for i in range(200)]
    assert pd_.find_spans(["staff 77-999-000000000 left"], pd_.fit_field(own)) == [[("card", 6, 22, "field")]]


def test_the_table_of_documents(spark, tmp_path):
    texts = [None, "", "no data", "é a.b@c.example 4111 1111 1111 1111, +1 (377) 555-0271", "1.2.3.4 1.2.3.4 x@y.example", "tel 020 7946 0018",
             *details()[:20]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pd_.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        fixed = [f"{pd_.KINDS[k]}:{s}:{e}" for s, k, e in expected(text or "")]
        row, kinds = rows[i], [x.split(":")[0] for x in fixed]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(k) for k in pd_.KINDS]
        assert row.base_sha256 == hashlib.sha256(",".join(fixed).encode()).hexdigest()
        assert set(fixed) <= set(row.spans.split(",")) and (i > 4 or row.spans == ",".join(fixed))
    assert rows[5].spans == "phone:4:17"


def test_decoding_is_the_best_of_all_tag_sequences():
    from itertools import product

    import numpy as np

    rng, field = np.random.default_rng(5), pd_.ShapeField()
    field.shapes, field.moves = rng.normal(size=field.shapes.shape), rng.normal(size=field.moves.shape)
    lengths = np.array([1, 4, 2, 4, 3])
    features = rng.integers(0, pd_.N_FEATURES, (lengths.sum(), 6))
    got, scores, at = field.decode(features, lengths).tolist(), field.scores(features), 0
    for n in lengths:
        def value(tags):
            return sum(scores[at + i, t] for i, t in enumerate(tags)) + field.moves[-1, tags[0]] + field.moves[tags[-1], -1] + sum(
                field.moves[a, b] for a, b in zip(tags, tags[1:]))
        assert tuple(got[at:at + n]) == max(product(range(field.n_tags), repeat=int(n)), key=value)
        at += n


def test_redaction_keeps_clean_texts_and_other_columns(spark):
    rows = [(i, t, "k") for i, t in enumerate(details())] + [(900, None, "k"), (901, "", "k"), (902, "clean text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    out = {r.doc_id: r for r in pd_.redact(docs).collect()}
    assert "[email]" in out[0].text and "[phone]" in out[0].text and "[ip]" in out[0].text and "@" not in out[0].text
    assert out[900].text is None and out[901].text == "" and out[902].text == "clean text" and out[902].found is None
    assert pd_.redact(docs.limit(0)).count() == 0


def test_copies_of_a_text_do_not_crowd_others_out_of_a_sample(spark):
    """Made-up texts: one of them 500 times, and 40 others."""
    for k in range(3):
        texts = [f"write to copy{k}@example.org"] * 500 + [f"call 555 0100 {i:06d}" for i in range(40)]
        got = [r.text for r in sample_rows(spark.createDataFrame([(t,) for t in texts], "text string"), 41)]
        assert sorted(got) == sorted(set(texts))
