"""Whitened leading components of embeddings, by Chebyshev-filtered subspace iteration.

A block of directions is multiplied again and again by the covariance of all
vectors.  Each product is one distributed pass over the centred rows; the matrix
itself is never built.  A Chebyshev polynomial of these passes damps the part of
the spectrum that is not wanted and lets the leading directions grow.  After each
filter, QR and a Rayleigh-Ritz step turn the block into estimates of eigenvectors,
until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import small
from cinelake.workspace import stored

#: Entries become whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this would not be exact as whole numbers.
LARGEST = 2.0**40
LONG = 2**63


@dataclass(frozen=True)
class Components:
    """Mean of the whole-number vectors and the leading eigenpairs of their covariance.

    ``sums`` are the exact sums of ``n`` vectors, ``vectors`` has one unit column per
    component, ``trace`` is the sum of all variances and ``residual`` the largest norm
    of ``V v - e v`` relative to the largest eigenvalue.
    """

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    residual: float
    passes: int


def whole_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, x`` with the entries as whole numbers, without unusable vectors.

    A vector is unusable if it is NULL or empty, or has an entry that is NULL, not
    finite or beyond 2^40.  Where lengths differ, those of the commonest length stay
    (of the longest one among equally common ones).
    """
    entries = F.col("embedding")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    x = F.transform(entries, lambda c: F.floor(c * SCALE) + SHIFT)
    named = rows.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    found = stored(named.where((F.size("embedding") > 0) & usable).select("vec_id", x.cast("array<long>").alias("x")), "whole-vectors")
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return found.where(F.size("x") == lengths[0]["length"]) if lengths else found


def matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column("x").flatten().to_numpy().reshape(-1, dimensions)


def summed(vectors: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray | None:
    """Sum of ``part(rows)`` over all rows, each task adding up its own.

    With many tasks, their sums are added in groups before the last ones reach the
    driver, so it never receives more than a few hundred arrays.
    """

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                new = part(matrix(batch.slice(start, 4096), dimensions))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(dtype).tobytes()], pa.binary())], names=["part"])

    def of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("part"):
                new = np.frombuffer(value.as_py(), dtype)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    parts = vectors.select("x").mapInArrow(of_rows, "part binary")
    tasks = len(vectors.inputFiles())
    if tasks > 256:
        parts = parts.repartition(int(tasks**0.5)).mapInArrow(of_parts, "part binary")
    found = [np.frombuffer(r["part"], dtype) for r in parts.collect()]
    return sum(found[1:], found[0]) if found else None


def lowest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], d: int, steps: int = 8) -> float:
    """A lower bound of the smallest eigenvalue, from a few Lanczos steps."""
    q = np.random.default_rng(2).standard_normal((d, 1))
    basis, beta = q / np.linalg.norm(q), 0.0
    products = np.zeros((d, 0))
    for _ in range(min(steps, d)):
        products = np.hstack([products, times(basis[:, -1:])])
        rest = products[:, -1:]
        for _ in range(2):
            rest = rest - basis @ (basis.T @ rest)
        beta = float(np.linalg.norm(rest))
        if beta <= 1e-12 * np.linalg.norm(products[:, -1]):
            break
        basis = np.hstack([basis, rest / beta])
    k = products.shape[1]
    small = basis[:, :k].T @ products
    return max(0.0, float(np.linalg.eigvalsh((small + small.T) / 2)[0]) - beta)


def leading_components(vectors: DataFrame, count: int = 8, degree: int = 8, tolerance: float = 1e-14, most_filters: int = 200) -> Components | None:
    """The ``count`` leading eigenpairs of the covariance of ``vectors`` (``vec_id, x``).

    The block holds four times as many directions as asked for, which widens the
    gap to the spectrum that is damped.  Filters are applied until every residual is
    below ``tolerance`` times the largest eigenvalue, or has reached the rounding
    error and no longer falls.  Directions without variance are not returned.
    ``None`` if there are no vectors.
    """
    first = vectors.select("x").first()
    if first is None:
        return None
    d = len(first["x"])
    *totals, n = map(int, summed(vectors, d, lambda x: np.append(x.sum(0), len(x)), np.int64))
    centred = centre(n, totals)
    passes = 0

    def times_covariance(q: np.ndarray) -> np.ndarray:
        """V q, by one pass over the rows."""
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return (rows.T @ (rows @ q)).ravel()

        return summed(vectors, d, part).reshape(d, -1) / n

    def ritz(q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eigenvalue estimates in falling order, their directions and V times these."""
        q, _ = np.linalg.qr(q)
        vq = times_covariance(q)
        small = q.T @ vq
        values, turn = np.linalg.eigh((small + small.T) / 2)
        turn = turn[:, ::-1]
        return values[::-1], q @ turn, vq @ turn

    trace = float(summed(vectors, d, lambda x: (centred(x) ** 2).sum(0)).sum() / n)
    width = min(d, 4 * count)
    low = lowest_eigenvalue(times_covariance, d) if width < d else 0.0
    values, q, vq = ritz(np.random.default_rng(1).standard_normal((d, width)))
    k, residual = min(count, width), np.inf
    for _ in range(most_filters):
        top = max(float(values[0]), np.finfo(float).tiny)
        now = float(np.linalg.norm(vq[:, :k] - q[:, :k] * values[:k], axis=0).max() / top)
        rounded = now < 1e-11 and now > residual / 4
        residual = min(residual, now)
        if residual <= tolerance or rounded or width == d:
            break
        # Damped is what lies between the lowest eigenvalue and the block's smallest estimate.
        high = max(float(values[-1]), 1e-9 * top)
        half = max((high - low) / 2, 1e-3 * high)
        middle = high - half
        before, here = q, (vq - middle * q) / half
        for _ in range(degree - 1):
            before, here = here, 2 / half * (times_covariance(here) - middle * here) - before
            scale = max(1.0, float(np.abs(here).max()))  # both alike, so that the recurrence holds
            before, here = before / scale, here / scale
        values, q, vq = ritz(here)
    else:
        raise RuntimeError(f"components not certified: residual {residual:.1e} after {passes} passes")
    kept = np.flatnonzero(values[:k] > 1e-12 * trace)
    v = q[:, kept]
    v = v * np.where(v[np.abs(v).argmax(0), np.arange(len(kept))] < 0, -1.0, 1.0) if len(kept) else v
    return Components(n, totals, values[kept], v, trace, residual, passes)


def centre(n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Takes the mean off rows of whole numbers, exactly up to the last rounding."""
    whole = np.array([s // n for s in sums])
    rest = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - rest


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sum)^2`` for every row, exact; ``None`` where
    it is beyond a long."""
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    offset = x - whole
    if len(x) and (float(n) * (float(np.abs(offset).max()) + 1)) ** 2 * len(sums) < LONG:
        return ((n * offset - rest) ** 2).sum(1).tolist()
    exact = ((n * offset.astype(object) - rest.astype(object)) ** 2).sum(1).tolist() if len(x) else []
    return [v if v < LONG else None for v in exact]


def whitened(vectors: DataFrame, found: Components | None) -> DataFrame:
    """Every vector's whitened coordinates, one row per vector and component.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared,
    ``explained`` the component's share of all variance, and ``identity_error`` the
    largest entry by which the covariance of the coordinates misses the identity.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None or not len(found.values):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, k, d = found.n, found.sums, len(found.values), len(found.sums)
    centred, basis, explained = centre(n, sums), found.vectors / np.sqrt(found.values), found.values / found.trace

    def moments(x: np.ndarray) -> np.ndarray:
        rows = np.hstack([centred(x) @ basis, np.ones((len(x), 1))])
        return (rows.T @ rows).ravel()

    sums_of_products = summed(vectors, d, moments).reshape(k + 1, k + 1) / n
    means = sums_of_products[:k, k]
    error = float(np.abs(sums_of_products[:k, :k] - np.outer(means, means) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 2048):
            x = matrix(batch, d)
            rows = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                pa.array((centred(x) @ basis).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)
