"""Whitening embeddings with exactly known eigenvalues.

Vectors become whole numbers, so their scatter matrix is a matrix of whole
numbers, known exactly however the rows are spread.  Its characteristic
polynomial is computed modulo many primes, each by reducing the matrix to
Hessenberg form, and put together by the Chinese remainder theorem.  The
matrix is symmetric, so all roots are real, and the polynomial's sign changes
count those above any point: halving intervals isolates each root to any
precision.  A component is a solution of ``(matrix - root) v = 0``, found by
inverse iteration in long decimals.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishwork.llm.storage import stored

# A component becomes floor(SCALE * component) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Digits of the decimals, and bits to which roots are isolated, relative to the largest.
_DIGITS, _ROOT_BITS = 70, 160
# Whole numbers add up in three parts of so many bits, so that sums over all rows fit.
_PART_BITS = 48
# Primes that one task reduces the matrix by at a time.
_PRIMES_AT_ONCE = 16


# --------------------------------------------------------------------------
# Exact sums
# --------------------------------------------------------------------------

def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * vectors)``, exactly; the shift is left out, as it changes no covariance."""
    return np.floor(vectors * float(SCALE)).astype(np.int64)


def scatter(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as whole numbers of any size."""
    x = np.column_stack((np.ones(len(x), np.int64), x))
    largest = int(np.abs(x).max(initial=1))
    total = np.zeros((x.shape[1], x.shape[1]), object)
    if largest >= 1 << 26:
        return total + x.astype(object).T @ x.astype(object)
    # Products of doubles are exact as long as their sums stay below 2 ** 53.
    step = (1 << 53) // largest**2
    for at in range(0, len(x), step):
        part = x[at : at + step].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _exact_sums(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Row count, sums and sums of products of the whole numbers, as one matrix: the scatter of ``(1, *x)``."""
    rows, columns = np.triu_indices(dimensions + 1)
    part, low = 1 << _PART_BITS, (1 << _PART_BITS) - 1

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            if len(batch):
                total += scatter(whole_numbers(np.stack(batch["vector"].to_numpy())))
        sums = total[rows, columns].tolist()
        yield pd.DataFrame(
            {"entry": range(len(sums)), "high": [s // part**2 for s in sums], "middle": [s // part & low for s in sums], "low": [s & low for s in sums]}
        )

    added = vectors.select("vector").mapInPandas(add, "entry int, high long, middle long, low long")
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    # One row for each pair of dimensions.
    for entry, high, middle, rest in added.groupBy("entry").agg(F.sum("high"), F.sum("middle"), F.sum("low")).collect():
        total[rows[entry], columns[entry]] = total[columns[entry], rows[entry]] = (high * part + middle) * part + rest
    return total


# --------------------------------------------------------------------------
# The characteristic polynomial
# --------------------------------------------------------------------------

def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``bits`` bits."""
    small = np.ones(int(limit**0.5) + 2, bool)
    small[:2] = False
    for i in range(2, int(len(small) ** 0.5) + 1):
        if small[i]:
            small[i * i :: i] = False
    small, found, end = np.flatnonzero(small), [], limit
    while sum(p.bit_length() - 1 for p in found) <= bits:
        start = end - (1 << 16)
        prime = np.ones(end - start, bool)
        for p in small.tolist():
            prime[-start % p :: p] = False
        found += (start + np.flatnonzero(prime)[::-1]).tolist()
        end = start
    needed = np.cumsum([p.bit_length() - 1 for p in found])
    return found[: int(np.searchsorted(needed, bits, "right")) + 1]


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The coefficients of ``det(x - matrix)``, lowest power first, modulo each of ``primes`` below 2 ** 31."""
    p = primes.astype(np.int64)
    each, size = np.arange(len(p)), len(matrix)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    p2, p3 = p[:, None], p[:, None, None]
    for k in range(1, size - 1):
        # Bring a row with an entry left of the diagonal up, then clear that column below it.
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot], h[:, k] = h[:, k].copy(), rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot], h[:, :, k] = h[:, :, k].copy(), columns
        inverse = np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(h[:, k, k - 1], p)])
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p2
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k : k + 1] % p3) % p3
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None, :] % p3).sum(axis=2)) % p2
    # The polynomials of the leading blocks, each from those before it.
    found = np.zeros((size + 1, len(p), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] = (found[k + 1] - h[:, k, k, None] * found[k]) % p2
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            found[k + 1] = (found[k + 1] - (h[:, i, k] * below % p)[:, None] * found[i]) % p2
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of ``det(x - matrix)``, lowest power first, for a matrix of whole numbers without negative eigenvalues.

    The primes are spread over tasks.
    """
    size = len(matrix)
    # No coefficient is larger than if all eigenvalues were equal.
    bound = (1 + -(-int(np.trace(matrix)) // size)) ** size
    primes = primes_below(1 << 31, bound.bit_length() + 1)

    def reduce_by(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _PRIMES_AT_ONCE):
                some = batch["prime"].to_numpy()[at : at + _PRIMES_AT_ONCE]
                yield pd.DataFrame({"prime": some, "coefficients": list(polynomials_modulo(matrix, some))})

    tasks = -(-len(primes) // _PRIMES_AT_ONCE)
    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
    found, modulus = [0] * (size + 1), 1
    # As many rows as primes, which the matrix's size decides.
    for prime, coefficients in dealt.mapInPandas(reduce_by, "prime long, coefficients array<long>").collect():
        inverse = pow(modulus, -1, prime)
        found = [c + modulus * ((r - c) * inverse % prime) for c, r in zip(found, coefficients)]
        modulus *= prime
    return [c - modulus if c > modulus // 2 else c for c in found]


# --------------------------------------------------------------------------
# Roots and components
# --------------------------------------------------------------------------

def _roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots are larger than ``point / 2 ** bits``, repeated ones counted as often, if all are real.

    By Descartes' rule, as many as the shifted polynomial has sign changes.
    """
    size = len(polynomial) - 1
    shifted = [c << bits * (size - i) for i, c in enumerate(polynomial)]
    for i in range(size):
        for j in range(size - 1, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], point: int, bits: int) -> int:
    value = 0
    for i, c in enumerate(reversed(polynomial)):
        value = value * point + (c << bits * i)
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest roots, falling, of a polynomial that has only real ones, none negative.

    They are given as whole numbers to be divided by 2 to the returned number
    of bits, and right to that last bit.  Roots of 0 are left out.
    """
    # The second coefficient is the sum of all roots, with its sign turned.
    top = 1 - polynomial[-2]
    bits = max(0, _ROOT_BITS - top.bit_length())
    roots = []
    for nth in range(1, min(count, len(polynomial) - 1) + 1):
        low, high, above_low, above_high = 0, top << bits, _roots_above(polynomial, 0, bits), 0
        if above_low < nth:
            break
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(polynomial, middle, bits)
            else:
                # One root in between: the sign tells on which side it is.
                sign = _sign(polynomial, middle, bits)
                above = above_low if sign and sign != (-1) ** above_high else above_high
            if above >= nth:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots, bits


def null_vectors(matrix: np.ndarray, roots: list[int], bits: int) -> np.ndarray:
    """A unit eigenvector of ``matrix`` for each of ``roots``, at right angles to those before it."""
    size, found = len(matrix), []
    with localcontext(prec=_DIGITS):
        exact = np.array([[Decimal(int(c)) for c in row] for row in matrix], object).reshape(size, size)
        for root in roots:
            # A hair beside the root, the matrix can be inverted and blows up nothing but the vector sought.
            system = exact - np.diag([Decimal(2 * root + 3) / Decimal(2 << bits)] * size)
            order = np.arange(size)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(system[k:, k])))
                system[[k, pivot]], order[[k, pivot]] = system[[pivot, k]], order[[pivot, k]]
                system[k + 1 :, k] /= system[k, k]
                system[k + 1 :, k + 1 :] -= np.outer(system[k + 1 :, k], system[k, k + 1 :])
            # Equal roots need different starts.
            start = np.random.default_rng(len(found)).integers(1, 1000, size)
            vector = np.array([Decimal(int(c)) for c in start], object)
            for _ in range(4):
                vector = vector[order]
                for k in range(size):
                    vector[k] -= system[k, :k] @ vector[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - (system[k, k + 1 :] @ vector[k + 1 :] if k + 1 < size else 0)) / system[k, k]
                for earlier in found:
                    vector = vector - (vector @ earlier) * earlier
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(len(found), size)


# --------------------------------------------------------------------------
# Whitening
# --------------------------------------------------------------------------

def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """The exact sum of ``(n * x - sums) ** 2`` over each row."""
    if np.abs(x).max() >= 1 << 26:
        return ((n * x.astype(object) - sums) ** 2).sum(axis=1).tolist()
    # Multiplied out, only a few numbers of a row can get large.
    half = 1 << 30
    high, low = (x @ np.array([int(s) // half for s in sums]), x @ np.array([int(s) % half for s in sums]))
    both = int((sums * sums).sum())
    return [n * n * a - 2 * n * (b * half + c) + both for a, b, c in zip((x * x).sum(axis=1).tolist(), high.tolist(), low.tolist())]


def _usable(vector: str) -> F.Column:
    """Whether a vector has components, all of them finite and small enough to become 64-bit numbers."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(1 << 52)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def whiten(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(<id_col>, component, n, deviation, whitened, explained, identity_error)`` for every vector and component.

    ``component`` counts from 1 by falling eigenvalue, ``n`` is the number of
    vectors, and ``whitened`` the vector's centred projection divided by its
    standard deviation.  ``deviation`` is the exact squared distance from the
    mean, times ``n`` squared.  ``explained`` is the component's share of the
    variance.  ``identity_error`` tells by how much the covariance of what is
    returned differs from the identity at most.

    Rows are left out if their vector is null or empty, has a component that
    is null, not finite or beyond 2 ** 52, or hasn't the length that most
    vectors have (the smaller of equally common ones).  Directions without
    variance give no component, so equal vectors, a single one or an empty
    table give an empty result, and fewer components come out where the
    vectors span fewer dimensions.  Repeated rows are vectors of their own.
    Other columns are ignored.  The matrix has a row for each dimension, and the work on it
    grows with the fourth power of their number.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.where(_usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    schema = f"id {dict(vectors.dtypes)['id']}, deviation decimal(38,0), whitened array<double>"
    length = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    roots, projection, explained, n, sums = [], None, [], 0, None
    if length:
        vectors = vectors.where(F.size("vector") == length["size"])
        sums = _exact_sums(vectors, length["size"])
        n = sums[0, 0]
        # n squared times the covariance.
        matrix = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
        roots, bits = largest_roots(characteristic_polynomial(spark, matrix), components)
        values = [root / (1 << bits) for root in roots]
        # From whole numbers, centred, to units of their standard deviation.
        projection = null_vectors(matrix, roots, bits) / np.sqrt(values)[:, None] * n
        explained = [value / int(np.trace(matrix)) for value in values]
    if not roots:
        vectors = vectors.limit(0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = whole_numbers(np.stack(batch["vector"].to_numpy()))
            centred = x - (sums[0, 1:] / n).astype(float)
            yield pd.DataFrame(
                {"id": batch["id"], "deviation": list(map(Decimal, deviations(x, n, sums[0, 1:]))), "whitened": list(centred @ projection.T)}
            )

    whitened = stored(vectors.mapInPandas(project, schema), "whitened")
    column = [F.col("whitened")[i] for i in range(len(roots))]
    errors = [F.abs(F.covar_pop(a, b) - int(i == j)) for i, a in enumerate(column) for j, b in enumerate(column) if i <= j]
    error = whitened.agg(reduce(lambda a, b: F.greatest(a, b), errors, F.lit(0.0))).first()[0]
    shares = F.array(*[F.lit(share) for share in explained]).cast("array<double>")
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("i") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("i")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
