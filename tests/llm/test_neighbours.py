import numpy as np

from campuspulse.llm import neighbours
from campuspulse.llm.neighbours import Collisions


def vectors(n=3000, seed=2):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 24))
    made = centres[rng.integers(0, 20, n)] + 0.4 * rng.normal(size=(n, 24))
    made[100:160] = made[0]  # many copies of one vector
    return made


def test_finds_nine_of_ten_true_neighbours(spark):
    made = vectors()
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(made)], "vec_id long, embedding array<double>, score string")
    found, total, right = {}, 0, 0
    for r in neighbours.nearest(table, "vec_id % 100 = 0", how=Collisions(block_rows=700, chunk_rows=10)).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3000, 100))
    for query, got in found.items():
        distance = np.sqrt(((made - made[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(made)), distance))[:10]
        assert sorted(got) == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-9 for v, s in got.values())
        right, total = right + len({v for v, _ in got.values()} & set(best.tolist())), total + 10
    assert right >= 0.9 * total
    assert [found[0][k][0] for k in range(1, 11)] == list(range(100, 110))  # ties go to the smaller id


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0, 1.0]),
            (8, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (7, [1.0, 1.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, "vec_id % 100 = 0").collect() == [(0, 1, 7, 1.0)]
    assert neighbours.nearest(table.limit(0), "vec_id % 100 = 0").count() == 0
