"""Whitening of embeddings along exact principal components.

Entries become integers, so the scatter matrix of all vectors is an integer matrix without rounding. Its characteristic polynomial
is worked out modulo many primes (reduction to Hessenberg form, primes dealt over tasks) and put together by the Chinese remainder
theorem. All its roots are real, so Descartes' rule counts the roots beyond any point exactly; bisection isolates the largest ones
to many digits. Each component is the null space of the scatter minus its root, found by inverse iteration with long decimals.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from causeway.llm.steps import scan, written

SCALE, SHIFT = 1024, 100_000
TOO_LARGE = 2.0**30  # entries from here on could overflow the exact sums
BLOCK_ROWS = 4096  # products below 2^40 of so many rows add up exactly in doubles
PRIMES_A_TASK = 8
ROOT_BITS = 160
DIGITS = 90


def integer_vectors(rows: DataFrame, vectors: str = "embedding") -> DataFrame:
    """vec_id and floor(1024 c) of every entry c, for the vectors that are usable."""

    def usable(c: Column) -> Column:
        return F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False))  # NaN is above all numbers

    entries = F.transform(vectors, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("entries")
    good = rows.where(F.col(vectors).isNotNull() & (F.size(vectors) > 0) & F.forall(vectors, usable))
    return good.select(F.col("vec_id").cast("long").alias("vec_id"), entries)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer matrices of at most BLOCK_ROWS rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(at, BLOCK_ROWS)
            yield block.column(0), block.column(1).flatten().to_numpy().reshape(block.num_rows, -1)


def exact_moments(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums, and sums of products, as Python integers."""

    def sums(batches):
        total = np.zeros((size + 1, size + 1), object)
        for _, block in _blocks(batches):
            block = np.column_stack([block, np.ones(len(block), np.int64)])
            high, low = (block >> 20).astype(float), (block & (2**20 - 1)).astype(float)
            mixed = (high.T @ low).astype(np.int64).astype(object)
            total += (high.T @ high).astype(np.int64).astype(object) * 2**40 + (mixed + mixed.T) * 2**20 + (low.T @ low).astype(np.int64)
        i, j = np.triu_indices(size + 1)
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "total"])

    parts = vectors.mapInArrow(sums, "i int, j int, total decimal(38,0)")
    products = np.zeros((size + 1, size + 1), object)
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():  # as many rows as the matrix has entries
        products[i, j] = products[j, i] = int(total)
    return products[size, size], list(products[size, :size]), products[:size, :size]


def primes_below(top: int, count: int) -> list[int]:
    """The largest primes below ``top`` (at most 2^32), by the Miller-Rabin test, which is exact there for these bases."""

    def prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7, 11):
            power = pow(base, odd, n)
            if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found: list[int] = []
    at = top - 1 - top % 2
    while len(found) < count:
        if prime(at):
            found.append(at)
        at -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients (constant first) of det(t - matrix) modulo a prime below 2^31."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for m in range(1, size - 1):
        nonzero = np.flatnonzero(h[m:, m - 1])
        if not len(nonzero):
            continue
        if pivot := int(nonzero[0]):
            h[[m, m + pivot]] = h[[m + pivot, m]]
            h[:, [m, m + pivot]] = h[:, [m + pivot, m]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, prime) % prime
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % prime) % prime
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % prime).sum(axis=1)) % prime
    # Polynomials of the leading blocks, each from the ones before it.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * below % prime
            below = below * int(h[i, i - 1]) % prime if i else 0
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % prime).sum(axis=0)) % prime
    return blocks[size]


def characteristic_polynomial(vectors: DataFrame, matrix: np.ndarray) -> list[int]:
    """Exact coefficients (constant first) of det(t - matrix) for a symmetric integer matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Elementary symmetric functions of the eigenvalues are largest when all are equal.
    bound = max(comb(size, k) * trace**k // size**k for k in range(size + 1)) + 1
    primes = primes_below(2**31, (2 * bound).bit_length() // 30 + 1)

    def remainders(batches):
        for batch in batches:
            own = [primes[i] for i in batch["id"]]
            yield {"prime": own, "rest": [polynomial_modulo(matrix, p).tolist() for p in own]}

    spark = vectors.sparkSession
    dealt = spark.range(0, len(primes), 1, -(-len(primes) // PRIMES_A_TASK))
    found = scan(dealt, remainders, "prime long, rest array<long>").collect()  # one short row for each prime
    product, out = 1, [0] * (size + 1)
    for prime, _ in found:
        product *= prime
    for prime, rest in found:
        others = product // prime
        unit = others * pow(others, -1, prime)
        out = [(c + r * unit) % product for c, r in zip(out, rest)]
    return [c - product if 2 * c > product else c for c in out]


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots to about ROOT_BITS bits, repeated ones as often as they occur. All roots must be real."""
    degree = len(polynomial) - 1
    top = abs(polynomial[-2])  # the sum of all roots, none of which is negative
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]  # its roots are 2^bits times as large
    beyond: dict[int, int] = {}

    def roots_above(at: int) -> int:
        """By Descartes' rule: sign changes of the polynomial shifted to ``at``."""
        if at not in beyond:
            shifted = scaled[::-1]
            for end in range(degree, 0, -1):
                for k in range(1, end + 1):
                    shifted[k] += at * shifted[k - 1]
            signs = [c > 0 for c in shifted if c]
            beyond[at] = sum(a != b for a, b in zip(signs, signs[1:]))
        return beyond[at]

    def value(at: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * at + c
        return total

    roots: list[Fraction] = []
    for k in range(1, min(count, roots_above(0)) + 1):
        low, high = 0, (top << bits) + 1
        for at, above in beyond.items():  # what earlier roots have shown
            low, high = (max(low, at), high) if above >= k else (low, min(high, at))
        while high - low > 1 and roots_above(low) - roots_above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(middle) >= k else (low, middle)
        above = value(high) > 0
        while high - low > 1:  # one root is left in between, so the sign tells its side
            middle = (low + high) // 2
            v = value(middle)
            low, high = (low, middle) if v == 0 or (v > 0) == above else (middle, high)
        roots.append(Fraction(high, 1 << bits))
    return roots


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors (one a row) for the given roots by inverse iteration; equal roots get orthogonal ones."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(matrix)
        found: list[np.ndarray] = []
        for number, root in enumerate(roots):
            shifted = exact.copy()
            # A little beside the root, as the matrix could be singular to the last digit there.
            shifted[np.diag_indices(size)] -= Decimal(root.numerator) / root.denominator * (1 + Decimal(10) ** -40)
            order = np.arange(size)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(shifted[k:, k])))
                shifted[[k, pivot]], order[[k, pivot]] = shifted[[pivot, k]], order[[pivot, k]]
                shifted[k + 1 :, k] /= shifted[k, k]
                shifted[k + 1 :, k + 1 :] -= np.outer(shifted[k + 1 :, k], shifted[k, k + 1 :])
            draw = np.random.default_rng(number)
            vector = np.array([Decimal(int(v)) for v in draw.integers(1, 1000, size)], object)
            for _ in range(4):
                for earlier in found:
                    vector = vector - earlier * (vector @ earlier)
                vector = vector[order]
                for k in range(size):
                    vector[k] -= shifted[k, :k] @ vector[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (shifted[k, k + 1 :] @ vector[k + 1 :] if k < size - 1 else 0)) / shifted[k, k]
                for earlier in found:
                    vector = vector - earlier * (vector @ earlier)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, float).reshape(len(roots), size)


def whiten(rows: DataFrame, components: int = 8, vectors: str = "embedding") -> DataFrame:
    """Project vectors on their first principal components, each scaled to variance 1: one row for each vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (vectors in the fit), deviation decimal(38,0), whitened, explained
    (the component's share of all variance), identity_error. All usable vectors are fitted, as integers x = floor(1024 c) + 100000.
    deviation is the exact sum over entries of (n x - S)^2, where S is the sum of x over all vectors. identity_error is how far
    the covariance of the whitened values is from the identity, at most.

    Vectors that are null, empty, or hold null, non-finite or huge entries (2^30 and more) are left out, and so are those that
    don't have the most common length. Components without variance don't exist: equal vectors or a single one give no rows, as
    does an empty table. Rows that repeat an id are vectors of their own; other columns are ignored.
    """
    every = integer_vectors(rows, vectors)
    sizes = every.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).take(1)
    size = sizes[0]["size"] if sizes else 1
    usable = every.where(F.size("entries") == size)
    n, sums, products = exact_moments(usable, size)
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))  # n^2 times the covariance
    roots = largest_roots(characteristic_polynomial(rows, scatter), components) if np.trace(scatter) else []
    axes = null_vectors(scatter, roots)
    # Doubles of sqrt(root), the length of n x - S along a component of variance 1.
    lengths = np.array([isqrt(r.numerator * 2**80 // r.denominator) / 2**40 for r in roots])

    def project(batches):
        for ids, block in _blocks(batches):
            fits = n * max(int(np.abs(block).max()), 1) < 2**61
            centred = (block if fits else block.astype(object)) * n - np.array(sums, np.int64 if fits else object)
            largest = int(np.abs(centred).max())
            squares = (centred if largest**2 * size < 2**63 else centred.astype(object)) ** 2
            deviation = pa.array([Decimal(int(v)) for v in squares.sum(axis=1)], pa.decimal128(38, 0))
            values = pa.array((centred.astype(float) @ axes.T / lengths).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, deviation, values], ["vec_id", "deviation", "values"])

    projected = written(usable.mapInArrow(project, "vec_id long, deviation decimal(38,0), values array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    spread = [F.abs(F.covar_pop(F.col("values")[i], F.col("values")[j]) - float(i == j)) for i, j in pairs]
    error = max(projected.agg(*spread).first()) if pairs else None
    shares = [float(r / int(np.trace(scatter))) for r in roots]
    return projected.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
