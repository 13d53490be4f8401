import math
import random
import zlib
from collections import Counter

from campuspulse.llm import language_model as lm


def texts(n=400):
    """Two made-up languages whose words follow each other in pairs."""
    rng, out = random.Random(3), []
    for _ in range(n):
        letter = rng.choice("ab")
        words = []
        for _ in range(rng.randrange(5, 60)):
            k = rng.randrange(30)
            words += [f"{letter}{k}", f"{letter}next{k}"]
        out.append(" ".join(words))
    return out


def run(spark, rows, monkeypatch=None):
    docs = spark.createDataFrame(rows, "doc_id long, held_out boolean, bytes binary")
    learnt = docs.filter("not held_out")
    counts = lm.count_words(learnt)
    return lm.score_texts(docs, counts, lm.train(learnt, lm.gather_vocabulary(counts))).collect()


def test_counts_and_base_scores_are_exact_and_the_model_beats_them(spark, monkeypatch):
    rows = [(i, i % 5 == 0, t.encode()) for i, t in enumerate(texts())] + [(900, False, b""), (901, True, "Ünseen WORDS\x0bA1".encode())]
    counts = Counter(w for _, held, t in rows if not held for w in [*t.lower().split(), lm.END])
    total, base = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    for common in (500_000, 50):  # with all counts known to the tasks, and with most of them joined
        monkeypatch.setattr(lm, "COMMON_WORDS", common)
        got = {r.doc_id: r for r in run(spark, rows)}
        for i, _, text in rows:
            tokens = [*text.lower().split(), lm.END]
            assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
            assert abs(got[i].base_score - sum(math.log10(counts[t] + 1) - base for t in tokens)) < 1e-6
        held = [r for r in got.values() if r.held_out and r.doc_id < 900]
        assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)


def test_documents_held_out_are_likelier_than_by_plain_counts(spark, sf_small):
    """By a twentieth of a power of ten for each token at least, also on texts that share no passage with those learnt."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    passages = {}
    for r in docs:
        words = (r.text or "").lower().split()
        for k in range(len(words) - 19):
            passages.setdefault(tuple(words[k:k + 20]), set()).add(r.doc_id)
    shared = {i for ids in passages.values() if len(ids) > 1 for i in ids}
    scores = lm.document_scores(spark, sf_small).collect()
    assert {r.doc_id: r.held_out for r in scores} == {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in docs}
    for rows in ([r for r in scores if r.held_out], [r for r in scores if r.held_out and r.doc_id not in shared]):
        tokens = sum(r.n_tokens for r in rows)
        assert tokens > 1000 and sum(r.score - r.base_score for r in rows) > 0.05 * tokens


def vocabulary(n_common, n_rare):
    """All counts, and what tasks know when the last ``n_rare`` words are not common."""
    words = [f"w{i}".encode() for i in range(n_common + n_rare)]
    counts = {w: 1 + i % 7 for i, w in enumerate(words)} | {lm.END: 9}
    mass = lm.np.ones(lm.TAIL_CLASSES)
    for w in words[n_common:]:
        mass[lm.tail_class(w)] += counts[w] + 1
    return counts, lm.Vocabulary({w: n for w, n in counts.items() if w not in words[n_common:]}, sum(counts.values()), len(counts), mass)


def test_chances_of_all_tokens_add_up_to_one():
    for n_common, n_rare in ((1500, 0), (1200, 300), (0, 40)):
        counts, known = vocabulary(n_common, n_rare)
        model = lm.MaxEntModel(known, lm.np.zeros((1 << 12, lm.BRANCHES), dtype="float32"))
        model.learn(lm.Tokens([b" ".join(list(counts)[:300])], known), 0.3)
        total = 0.0
        for word in counts:
            tokens = lm.Tokens([b"w1 w2" if word == lm.END else b"w1 w2 " + word], known)
            total += 10 ** (model.score(tokens)[2] + (math.log10(counts[word] + 1) if tokens.count[2] < 0 else 0))
        for k in range(lm.TAIL_CLASSES):  # one unknown word for each shared leaf
            unknown = next(w for w in (f"w1 w2 x{i}".encode() for i in range(9999)) if lm.tail_class(w) == k)
            total += 10 ** model.score(lm.Tokens([unknown], known))[2]
        assert abs(total - 1) < 1e-3


def test_errors_of_choices_that_share_a_row_are_added_up():
    rng = lm.np.random.default_rng(1)
    model = lm.MaxEntModel(vocabulary(40, 0)[1], lm.np.zeros((64, lm.BRANCHES), dtype="float32"))
    for n_rows in (1, 9, 64):
        rows, error = rng.integers(0, n_rows, 500), rng.random((500, lm.BRANCHES), dtype="float32")
        at, sums = model._sum_by_row(rows, lm.np.arange(500, dtype="int32"), error)
        assert sorted(at.tolist()) == sorted(set(rows.tolist()))
        for row, got in zip(at, sums, strict=True):
            assert lm.np.allclose(got, error[rows == row].sum(axis=0), rtol=1e-4)


def test_tokens_are_the_words_between_blanks_and_an_end_for_each_text():
    given = [b"", b"  ", b" One\x0btwo\x0c THREE\r\n", "\xc4b\xa0c d".encode(), b"w1", b"\xff w1 x\x1fy "]
    tokens = lm.Tokens(given, vocabulary(3, 2)[1])
    assert tokens.words.to_pylist() == [w for t in given for w in [*t.lower().split(), lm.END]]
    assert tokens.text.tolist() == [k for k, t in enumerate(given) for _ in range(len(t.split()) + 1)]
    assert [int(n) for w, n in zip(tokens.words.to_pylist(), tokens.count, strict=True) if w == b"w1"] == [2, 2]


def test_scores_follow_what_is_learnt_between_them():
    known = vocabulary(40, 0)[1]
    model, tokens = lm.MaxEntModel(known, lm.np.zeros((1 << 12, lm.BRANCHES), dtype="float32")), lm.Tokens([b"w1 w2 w3"], known)
    before = model.score(tokens).sum()
    model.learn(tokens, 0.25)
    assert model.score(tokens).sum() > before


def test_every_common_word_is_predicted_from_the_words_before_it():
    """Also the last of 3000 equally frequent words, and from the third word back alone."""
    known = lm.Vocabulary({f"w{i}".encode(): 5 for i in range(3000)} | {lm.END: 5}, 15005, 3001, lm.np.ones(lm.TAIL_CLASSES))
    for seen, asked in ((b"w7 w8 w9 w2999", b"w7 w8 w9 w2999"), (b"w7 w8 w9 w2998", b"w7 w18 w19 w2998")):
        model = lm.MaxEntModel(known, lm.np.zeros((1 << 16, lm.BRANCHES), dtype="float32"))
        before = model.score(lm.Tokens([asked], known))[3]
        for _ in range(20):
            model.learn(lm.Tokens([seen], known), 0.25)
        assert model.score(lm.Tokens([asked], known))[3] > before + 1


def test_the_table_and_the_rounds_grow_with_the_texts():
    plans = [lm.training_plan(n, 50_000) for n in (10**6, 10**8, 10**10, 10**12)]
    for (rows, rounds, tasks), (more_rows, more_rounds, more_tasks) in zip(plans, plans[1:], strict=False):
        assert more_rows > rows and more_rounds > rounds and more_tasks > tasks
    assert lm.training_plan(10**6, 400_000)[0] >= 400_000


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = [(1, True, b"a b")]
    assert run(spark, docs)[0].base_score == 0.0
    assert run(spark, [(None, False, b"")])[0].n_known == 1
