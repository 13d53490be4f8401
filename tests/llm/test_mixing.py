import random

import numpy as np

from campuspulse.llm import mixing


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Fill by weight, cap, and share the excess again until nothing is above its limit."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        full = {n for n in open_ if left * weight[n] / sum(weight[m] for m in open_) > most * sizes[n] + 1e-9}
        if not full:
            return target | {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        target |= {n: most * sizes[n] for n in full}
        left, open_ = left - sum(most * sizes[n] for n in full), open_ - full
    return target


def documents(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", "c", "d", None] + ["hot"] * 5), " ".join("w" * rng.randrange(1, 60)), "x") for i in range(900)]
    rows += [(900, "e", None, "x"), (901, "a", "", None), (902, "b", "w w w", "x"), (902, "b", "w w w", "x"), (None, "c", "w", "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def test_sources_meet_their_targets(spark, monkeypatch):
    docs = documents(spark)
    for block_rows in (4096, 40):
        monkeypatch.setattr(mixing.balanced_choice, "__defaults__", (block_rows,))
        rows = mixing.mix(docs).collect()
        sizes, taken, target = {}, {}, {}
        for r in rows:
            assert r.copies in (0, 1, 2)
            source = r.doc.source
            sizes[source] = sizes.get(source, 0) + r.size
            taken[source], target[source] = taken.get(source, 0) + r.copies * r.size, r.target
        wanted = expected_targets(sizes)
        assert len(rows) == docs.count() and all(abs(target[s] - wanted[s]) < 1e-6 for s in sizes)
        assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 2 for s in sizes)


def test_reruns_agree_however_rows_are_dealt(spark):
    docs = documents(spark)
    first, again = ([(str(r.doc.doc_id), r.copies) for r in mixing.mix(d).collect()] for d in (docs, docs.repartition(7)))
    assert sorted(first) == sorted(again)
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(1)
    chance, size = rng.random(500), rng.integers(1, 1000, 500).astype(float)
    after = mixing.fly(chance, size, rng.random(1001))
    assert ((after > 0) & (after < 1)).sum() <= 2
    assert abs(after.sum() - chance.sum()) < 1e-6 and abs(after @ size - chance @ size) < 1e-3
