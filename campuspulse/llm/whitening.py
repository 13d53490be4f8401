"""Whitened embeddings from the exact characteristic polynomial of their scatter.

Vectors are rounded to whole steps, so their sums and products are whole
numbers and the scatter matrix (n * sum of x x' - S S', which is n**2 times the
covariance) is exact.  Its characteristic polynomial is worked out modulo many
primes by Hessenberg reduction, each prime in a task of its own right, and put
together by Chinese remaindering.  All its roots are real, so the sign changes
of the shifted polynomial count the roots above any point: that isolates every
eigenvalue, repeated ones included, and bisection narrows it to far below double
precision.  One step of inverse iteration in whole numbers then gives the
vectors of its null space.

Only numbers of the matrix's own size leave the tasks, however many vectors
there are.

Defined results: vectors that are null, empty or hold a null or non-finite
entry are left out; vectors of different lengths are whitened apart; repeated
rows count each time; directions without any variance have no component, so
fewer than two different vectors give no rows; entries beyond ``LARGEST`` steps
count as ``LARGEST``.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.llm.text import cut_lineage, read_table

#: Steps of one unit, and the most steps of an entry.
STEPS, LARGEST = 64, 2**53
#: Binary digits after the point of eigenvalues and of the elimination.
DIGITS = 128
_DIGITS_38 = 10**38


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """Rows of whole steps."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.clip(np.floor(STEPS * entries), -LARGEST, LARGEST).astype(np.int64)


def _safe(rows: np.ndarray, largest: int, limit: int) -> np.ndarray:
    """``rows``, as Python's unbounded numbers where a result up to ``largest`` would not fit below ``limit``."""
    return rows if largest < limit else rows.astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all entries, and of a leading 1 that gives their count and sums, per length of vector."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"])
        for length in pc.unique(sizes).to_pylist():
            x = _whole(batch["vector"].filter(pc.equal(sizes, length)), length)
            x = np.hstack([np.ones((len(x), 1), dtype=np.int64), x])
            if int(np.abs(x).max()) ** 2 * len(x) < 2**53:  # exact in floating point, which is faster
                product = (x.T.astype(float) @ x).astype(np.int64).astype(object)
            else:
                product = x.T.astype(object) @ x.astype(object)
            sums[length] = sums.get(length, 0) + product
    for length, total in sums.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_pydict({
            "length": pa.array(np.full(len(i), length), pa.int32()), "i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
            "total": pa.array(total[i, j].tolist(), pa.decimal128(38, 0))})


def _primes() -> Iterator[int]:
    """Primes below 2**31, largest first: four bases settle numbers of this size."""
    def passes(n: int, base: int) -> bool:
        twos = ((n - 1) & (1 - n)).bit_length() - 1
        x = pow(base, (n - 1) >> twos, n)
        return x == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos))

    return (n for n in count(2**31 - 1, -2) if all(passes(n, base) for base in (2, 3, 5, 7)))


def characteristic_residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo ``prime``, lowest first."""
    h, d = (matrix % prime).astype(np.int64), len(matrix)
    for k in range(1, d - 1):  # similar matrix with zeros below its first subdiagonal
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        order = np.arange(d)
        order[[k, k + below[0]]] = order[[k + below[0], k]]
        h = h[order][:, order]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    minors = np.zeros((d + 1, d + 1), dtype=np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    for m in range(d):
        weights, run = np.zeros(m + 1, dtype=np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = int(h[i, m]) * run % prime
            run = run * int(h[i, i - 1]) % prime if i else run
        minors[m + 1, 1:] = minors[m, :-1]
        minors[m + 1] = (minors[m + 1] - (weights[:, None] * minors[:m + 1] % prime).sum(axis=0)) % prime
    return minors[d]


def _joined(primes: list[int], residues: np.ndarray) -> list[int]:
    """The whole numbers (of either sign) that leave these residues."""
    whole = prod(primes)
    parts = [whole // p * pow(whole // p, -1, p) for p in primes]
    values = (sum(int(r) * part for r, part in zip(column, parts)) % whole for column in residues.T)
    return [v - whole if 2 * v > whole else v for v in values]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``: sign changes after a shift, exact if all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], bound: int, most: int) -> list[int]:
    """The largest positive roots, repeated ones each time, rounded up to whole numbers; none may exceed ``bound``."""
    found: list[int] = []
    open_parts = [(0, bound, 0, _roots_above(polynomial, 0))]  # (low, high], roots above high, roots above low
    while open_parts and len(found) < most:
        low, high, over, upto = open_parts.pop()
        if upto - over == 1:  # isolated: signs are enough
            while high - low > 1:
                middle = (low + high) // 2
                value = reduce(lambda total, c: total * middle + c, reversed(polynomial), 0)
                low, high = (middle, high) if value and (value > 0) == (over % 2 == 1) else (low, middle)
        if high - low == 1:
            found += [high] * (upto - over)
        elif upto > over:
            middle = (low + high) // 2
            above = _roots_above(polynomial, middle)
            open_parts += [(low, middle, above, upto), (middle, high, over, above)]
    return found[:most]


def null_space(matrix: np.ndarray, vectors: int) -> np.ndarray:
    """Orthonormal columns that ``matrix`` (whole numbers with ``DIGITS`` digits after the point) all but maps to zero."""
    d, rng = len(matrix), random.Random(17)
    a = np.hstack([matrix, np.array([[rng.getrandbits(20) - 2**19 << DIGITS for _ in range(vectors)] for _ in range(d)], dtype=object)])
    for k in range(d):
        at = max(range(k, d), key=lambda row: abs(a[row, k]))
        a[[k, at]] = a[[at, k]]
        a[k, k] = a[k, k] or 1
        factors = (a[k + 1:, k] << DIGITS) // a[k, k]
        a[k + 1:, k:] -= factors[:, None] * a[k, k:] >> DIGITS
    y = a[:, d:]
    for k in range(d - 1, -1, -1):
        y[k] = ((y[k] << DIGITS) - a[k, k + 1:d] @ y[k + 1:]) // a[k, k]
    scaled = np.array([[value / max(map(abs, column)) for value in column] for column in y.T.tolist()]).T
    return np.linalg.qr(scaled)[0]


@dataclass(frozen=True)
class Whitener:
    """Mean (as ``sums`` over ``n`` vectors), components and eigenvalues of vectors of one length."""

    n: int
    sums: np.ndarray         # per dimension, in steps
    components: np.ndarray   # one column each
    eigenvalues: np.ndarray  # of the covariance
    explained: np.ndarray    # shares of the variance

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened rows, and each row's sum of squares of ``n * x - sums``."""
        largest = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max())
        offset = self.n * _safe(x, largest, 2**63) - self.sums
        squares = (_safe(offset, largest**2 * x.shape[1], 2**63) ** 2).sum(axis=1)
        return (offset / self.n).astype(float) @ (self.components / np.sqrt(self.eigenvalues)), squares.tolist()


def _in_tasks(spark: SparkSession, items: int, work: Callable[[int], np.ndarray]) -> list[np.ndarray]:
    """``work`` of 0 to ``items`` - 1, done in tasks."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_pylist()
            yield pa.RecordBatch.from_pydict({"id": ids, "done": [work(i).tobytes() for i in ids]})

    tasks = min(items, spark.sparkContext.defaultParallelism)
    done = spark.range(0, items, 1, tasks).mapInArrow(of_batches, "id long, done binary").collect()
    return [r.done for r in sorted(done, key=lambda r: r.id)]


def fit(spark: SparkSession, products: np.ndarray, most: int) -> Whitener | None:
    """The whitener of the given sums of products (first row and column: of a leading 1); none without any variance."""
    n, sums = products[0, 0], products[0, 1:]
    scatter, d = n * products[1:, 1:] - np.outer(sums, sums), len(sums)
    total = int(np.trace(scatter))
    if not total:
        return None
    largest = 2 * (total // d + 2) ** d  # no coefficient is larger, as no eigenvalue is negative
    products_of_primes, primes = 1, []
    for prime in takewhile(lambda _: products_of_primes <= 2 * largest, _primes()):
        primes.append(prime)
        products_of_primes *= prime
    residues = _in_tasks(spark, len(primes), lambda i: characteristic_residues(scatter, primes[i]))
    polynomial = _joined(primes, np.array([np.frombuffer(r, dtype=np.int64) for r in residues]))

    finer = [c << DIGITS * (d - k) for k, c in enumerate(polynomial)]
    roots = largest_roots(finer, total + 1 << DIGITS, d)
    first = {root: k for k, root in reversed([*enumerate(roots)])}
    taken = roots[:most]

    def component(i: int) -> np.ndarray:
        around = (scatter << DIGITS) - np.diag([taken[i]] * d).astype(object)
        return np.ascontiguousarray(null_space(around, roots.count(taken[i]))[:, i - first[taken[i]]])

    columns = [np.frombuffer(c) for c in _in_tasks(spark, len(taken), component)]
    return Whitener(n, sums, np.stack(columns, axis=1), np.array([r / (n * n << DIGITS) for r in taken]),
                    np.array([r / (total << DIGITS) for r in taken]))


def _identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest entry of the covariance of the whitened vectors less the identity."""
    means = np.array(whitened.agg(F.array(*(F.avg(F.col("whitened")[k]) for k in range(components)))).first()[0])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for batch in batches:
            centred = batch["whitened"].flatten().to_numpy().reshape(-1, components) - means
            total += centred.T @ centred
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total.ravel()})

    entries = whitened.select("whitened").mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(
        (F.sum("total") / n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)).alias("off"))
    return entries.agg(F.max(F.abs("off"))).first()[0]


def whiten(vectors: DataFrame, most: int = 32, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened`` (an array), ``explained`` (an array) and ``identity_error`` of each vector.

    ``deviation`` is the exact sum of squares of ``n * x - S`` (null beyond 38 digits); there are ``most`` components at most.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    entries = usable.select("vector").mapInArrow(_moments, "length int, i int, j int, total decimal(38,0)").groupBy(
        "length", "i", "j").agg(F.sum("total").alias("total")).collect()  # as many as a matrix has
    parts = []
    for length in sorted({r.length for r in entries}):
        products = np.zeros((length + 1, length + 1), dtype=object)
        for r in entries:
            if r.length == length:
                products[r.i, r.j] = products[r.j, r.i] = int(r.total)
        whitener = fit(spark, products, most)
        if whitener is not None:
            parts.append(_whitened(usable.filter(F.size("vector") == length), length, whitener))
    empty = spark.createDataFrame([], f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, n long, deviation decimal(38,0), "
                                      "whitened array<double>, explained array<double>, identity_error double")
    return reduce(DataFrame.union, parts) if parts else empty


def _whitened(usable: DataFrame, length: int, whitener: Whitener) -> DataFrame:
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, squares = whitener.apply(_whole(batch["vector"], length))
            ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array([s if s < _DIGITS_38 else None for s in squares], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    rows = cut_lineage(usable.mapInArrow(of_batches, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"))
    error = _identity_error(rows, whitener.n, len(whitener.eigenvalues))
    return rows.select("vec_id", F.lit(whitener.n).cast("long").alias("n"), "deviation", "whitened",
                       F.array(*map(F.lit, whitener.explained.tolist())).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on each of the 32 directions in which the vectors vary most, with variance one."""
    whitened = whiten(read_table(spark, base, "embeddings"))
    parts = whitened.select("*", F.posexplode("whitened").alias("k", "value"))
    return parts.select("vec_id", (F.col("k") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                        F.col("value").alias("whitened"), F.get("explained", "k").alias("explained"), "identity_error")
