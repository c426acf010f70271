"""Exact top-k search by inner product with a table of pivot distances.

Vectors get one more component that brings all of them to the same length; the
largest inner products are then the smallest distances, and distances obey the
triangle inequality.  Each vector's distances to a few dozen pivots are stored
once.  For a query, the largest difference to those of a candidate is a lower
bound of their distance.  Candidates are evaluated in the order of that bound,
and the search ends when the next bound cannot beat the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.workspace import stored


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``_row, vec_id, v`` with components ``floor(scale * x)``.

    Rows without a key and vectors that are NULL or have a NULL or non-finite component are left out, as
    are those whose length is not the table's most common one.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    found = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).alias("vec_id"), whole.alias("v"))
    found = stored(found.withColumn("_row", F.monotonically_increasing_id()), "whole-vectors")
    usual = found.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return found.where(F.size("v") == (usual[0] if usual else 0))


def choose_pivots(sample: np.ndarray, longest: float, n: int) -> np.ndarray:
    """Vectors of the sample far from each other, with their added component."""
    full = lifted(sample, longest)
    chosen, far = [0], ((full - full[0]) ** 2).sum(1)
    while len(chosen) < min(n, len(full)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((full - full[chosen[-1]]) ** 2).sum(1))
    return full[chosen]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a component that gives each the squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))])


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point to every pivot."""
    squares = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best(query: np.ndarray, to_pivots: np.ndarray, own: int, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, longest: float, k: int, step: int = 256):
    """Positions and scores of the ``k`` best candidates, ties to the smaller id."""
    bound = np.abs(table - to_pivots).max(1)
    # Rounding of the square roots must not hide a candidate.
    highest = ((query.astype(float) ** 2).sum() + longest - np.maximum(bound * (1 - 1e-9) - 1e-3, 0) ** 2) / 2 + 1
    order = np.argsort(-highest, kind="stable")
    places, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    for at in range(0, len(order), step):
        if len(scores) == k and highest[order[at]] < scores[-1]:
            break
        new = order[at : at + step]
        new = new[rows[new] != own]
        places, scores = np.append(places, new), np.append(scores, vectors[new] @ query)
        top = np.lexsort((rows[places], ids[places], -scores))[:k]
        places, scores = places[top], scores[top]
    return places, scores


def top_k(
    vectors: DataFrame, every: int = 50, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    scale: int = 256, pivots: int = 32, sample: int = 2048, query_block: int = 2048, block: int = 8192,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row whose ``key`` is divisible by
    ``every``, the ``k`` other rows of the highest inner product.

    Queries and candidates are dealt into blocks of bounded size, and each pair of
    blocks is searched in a task of its own; only the ``k`` best of each go on.
    Repeated rows are candidates of each other.  Pivots come from a sample of
    ``sample`` vectors; they affect the speed and not the result.
    """
    rows = whole_vectors(vectors, key, vector, scale)
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, asked, longest = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("vec_id") % every == 0, 1)), F.max(square)).first()
    longest = longest or 0.0
    picked = rows.orderBy(F.xxhash64("vec_id", "_row"), "_row").limit(sample).select("v").collect()
    points = choose_pivots(np.array([r[0] for r in picked], float), longest, pivots) if picked else np.zeros((1, 1))
    # Below this length, sums of whole numbers are exact in floating point.
    number = np.float64 if longest < 1 << 52 else np.int64

    def add_distances(batches):
        for batch in batches:
            if batch.num_rows:
                v = np.array(batch.column("v").to_pylist(), float)
                table = distances(lifted(v, longest), points)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], names=[*batch.schema.names, "far"])

    table = stored(rows.mapInArrow(add_distances, "vec_id long, v array<long>, _row long, far array<double>"), "pivot-distances")
    deal = lambda count, size, salt: F.pmod(F.xxhash64("_row", F.lit(salt)), F.lit(max(1, -(-count // size)))).cast("int")
    blocks = lambda count, size: F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-count // size)) - 1)))
    queries = table.where(F.col("vec_id") % every == 0).select("vec_id", "v", "_row", deal(asked, query_block, 1).alias("q"), blocks(n, block).alias("c"))
    candidates = table.select("vec_id", "v", "_row", "far", deal(n, block, 2).alias("c"), blocks(asked, query_block).alias("q"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {name: [] for name in ("query_row", "query_id", "vec_id", "row", "score")}
        if left.num_rows and right.num_rows:
            ids, own = right.column("vec_id").to_numpy(), right.column("_row").to_numpy()
            far = np.array(right.column("far").to_pylist())
            v = np.array(right.column("v").to_pylist(), np.int64).astype(number)
            asking = np.array(left.column("v").to_pylist(), np.int64).astype(number)
            near = distances(np.column_stack([asking.astype(float), np.zeros(len(asking))]), points)
            for query, to_pivots, row, query_id in zip(asking, near, left.column("_row").to_pylist(), left.column("vec_id").to_pylist()):
                places, scores = best(query, to_pivots, row, own, ids, v, far, longest, k)
                out["query_row"] += [row] * len(places)
                out["query_id"] += [query_id] * len(places)
                out["vec_id"] += ids[places].tolist()
                out["row"] += own[places].tolist()
                out["score"] += [int(s) for s in scores]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(search, "query_row long, query_id long, vec_id long, row long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
