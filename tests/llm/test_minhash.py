import random

import numpy as np

from campuspulse.llm import minhash


def expected(rows):
    """Groups by comparing every two sets of shingles."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    label = [*range(len(rows))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return {rows[i][0]: (len(sets[i]), min(r[0] for r, x in zip(rows, label) if x == label[i])) for i in range(len(rows))}


def near_copies(seed=2):
    """Chains of texts that each change a few words of the one before, at many similarities."""
    rng, rows = random.Random(seed), []
    for _ in range(25):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 40, 200]))]
        for _ in range(12):
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
            rows.append((1000 + rng.randrange(10**6), " ".join(words)))
    return rows


ODD = [(7, None), (8, ""), (9, " \n"), (10, "One"), (11, "one"), (12, "one two"), (13, "ONE  two"), (14, "É a b"), (15, "é a b"),
       (16, "x " * 5000), (17, "X x x"), (18, "one two one two")]


def test_groups_match_a_comparison_of_all_sets(spark, monkeypatch):
    rows = near_copies() + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "'x' AS text_key", "2 AS bits")

    def groups():
        return {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs).collect()}

    assert groups() == expected(rows)
    for name, value in (("TILE_MEMBERS", 3), ("TILE_SHINGLES", 500)):
        for f in (minhash.candidate_links, minhash.confirmed_links):
            monkeypatch.setattr(f, "__defaults__", (value,))
    monkeypatch.setattr(minhash, "TEXTS_COPIED", 0)
    assert groups() == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (None, "alone here now"), (3, "a b c d e")]
    got = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]
    assert minhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_gives_few_links():
    calls = []

    def near(one):
        calls.append(one)
        return np.abs(np.arange(1000) - one) < 990

    assert len(minhash.spanning_links(1000, near)) == 999 and len(calls) < 20


def test_estimate_follows_the_similarity():
    rng = np.random.default_rng(1)
    for similarity in (0.2, 0.5, 0.85):
        equal = []
        for _ in range(60):
            x = rng.integers(0, 2**63, 2000, dtype=np.uint64)
            own = round(1000 * (1 - similarity) / (1 + similarity))
            a, b = x[:1000], np.concatenate([x[own:1000], x[1000:1000 + own]])
            equal.append(np.mean((minhash.minima(a) ^ minhash.minima(b)) & np.uint64(1) == 0))
        assert abs(2 * np.mean(equal) - 1 - similarity) < 0.03
