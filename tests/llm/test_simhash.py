import random

import numpy as np
import xxhash

from campuspulse.llm import simhash
from campuspulse.llm.components import connected_components


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition(spark):
    texts = [None, "", " ", "One", "one two THREE", "É é a b c d", "a b c d e f g " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.f % (1 << 64) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: expected_fingerprint(t) for i, t in enumerate(texts)}


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1}
    for value in list(values)[:60]:  # chains of values that differ in a few bits
        for _ in range(5):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            values.add(value)
    f = np.array(sorted(values), dtype=np.uint64)
    near = np.bitwise_count(f[:, None] ^ f[None]) <= 4
    label = np.arange(len(f))
    while (new := np.where(near, label, len(f)).min(axis=1)).tolist() != label.tolist():
        label = new
    table = spark.createDataFrame([(x,) for x in f.view(np.int64).tolist()], "f long")
    for tile_rows in (100_000, 16):
        links = simhash.close_links(table, 4, tile_rows)
        root = {r.node: r.root for r in connected_components(links).collect()}
        groups = {}
        for x, group in zip(f.view(np.int64).tolist(), label.tolist()):
            groups.setdefault(group, []).append(root.get(x, x))
        assert all(len(set(g)) == 1 for g in groups.values())
        assert len({g[0] for g in groups.values()}) == len(groups)


def test_a_large_group_hands_on_few_links(spark):
    star = [1 << a | 1 << b for a in range(64) for b in range(a)]  # all within four bits of each other
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in star], "f long")
    assert simhash.close_links(table).count() <= 2 * len(star)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e", "x"), (3, "A b c d e", "y"), (3, "A b c d e", "y"), (None, "a b c d e", "z"), (9, "quite another text here", "w"),
            (7, None, "v"), (8, " ", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (600, 600)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 400: 400, 500: 400, 600: 600}
