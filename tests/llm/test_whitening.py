from fractions import Fraction

import numpy as np
import pytest

from campuspulse.llm import whitening


def by_hand(rows, most=32):
    """Covariance in exact fractions, then the library's eigenvectors."""
    x = [[int(np.floor(64 * c)) for c in row] for row in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    off = [[n * c - s for c, s in zip(row, sums)] for row in x]
    cov = np.array([[float(Fraction(sum(r[i] * r[j] for r in off), n**3)) for j in range(len(sums))] for i in range(len(sums))])
    values, vectors = np.linalg.eigh(cov)
    keep = [k for k in np.argsort(-values) if values[k] > 1e-9 * values.max()][:most]
    whitened = np.array(off, dtype=float) / n @ vectors[:, keep] / np.sqrt(values[keep])
    return [sum(c * c for c in r) for r in off], whitened, values[keep] / np.trace(cov)


def test_matches_the_librarys_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).tolist()
    odd = [(900, None), (901, []), (902, [1.0, None] * 6), (903, [float("nan")] * 12), (904, [float("inf")] * 12)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS n", "2 AS vector")
    rows = sorted(whitening.whiten(table, 5).collect())
    deviation, whitened, explained = by_hand(vectors, 5)
    assert [(r.vec_id, r.n, int(r.deviation)) for r in rows] == [(k, 300, d) for k, d in enumerate(deviation)]
    got = np.array([r.whitened for r in rows])
    got *= np.sign((got * whitened).sum(axis=0))  # either sign
    assert np.abs(got - whitened).max() < 1e-9
    assert rows[0].explained == pytest.approx(explained.tolist(), rel=1e-12) and rows[0].identity_error < 1e-9


def test_repeated_and_missing_directions(spark):
    """Equal variances share a space of any basis; a copied and a fixed entry add no direction."""
    corners = [[float(s * (k == i)) for k in range(4)] for i in range(4) for s in (-2, 2)]
    rows = [(k, [*c, c[0], 3.0]) for k, c in enumerate(corners)]
    got = whitening.whiten(spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 16 and len(got[0].whitened) == 4 and got[0].identity_error < 1e-12
    assert got[0].explained == pytest.approx([0.4, 0.2, 0.2, 0.2])


def test_small_tables_other_lengths_and_huge_entries(spark):
    def whiten(*vectors):
        return whitening.whiten(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>")).collect()

    assert whiten() == [] and whiten([1.0, 2.0]) == [] and whiten([1.0, 2.0], [1.0, 2.0]) == []
    two = whiten([0.0], [1.0], [0.0, 1.0], [5.0, 1.0])
    assert [abs(r.whitened[0]) for r in two] == pytest.approx([1.0] * 4) and {r.n for r in two} == {2}
    assert whiten([1e300, 0.0], [-1e300, 1.0], [0.0, 1.0])[0].identity_error < 1e-6


def test_polynomial_and_roots():
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], dtype=object)  # eigenvalues 3, 3, 1, 0
    prime = next(whitening._primes())
    assert prime == 2**31 - 1
    residues = whitening.characteristic_residues(matrix, prime)
    assert whitening._joined([prime], residues[None]) == [0, -9, 15, -7, 1]
    assert whitening.largest_roots([0, -9, 15, -7, 1], 9, 9) == [3, 3, 1]
    assert whitening.largest_roots([0, -9, 15, -7, 1], 9, 1) == [3]
