"""Exact search against scoring every pair."""

import math

import numpy as np
import pytest

from cinelake.llm import nearest


def plain(rows, every, k):
    ok = [(i, n, [math.floor(256 * x) for x in v]) for n, (i, v) in enumerate(rows) if v and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, n, q in ok:
        if i % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, m, v in ok if m != n)
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 40)])
def test_equals_scoring_every_pair(spark, blocks):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.2 * rng.normal(size=8)).round(3).tolist()) for i in range(400)]
    rows += [(10, rows[10][1]), (20, rows[3][1]), (500, [0.0] * 8), (501, None), (510, [None] * 8), (520, [float("nan")] * 8), (530, [float("inf")] * 8)]
    rows += [(600 + i, rows[5][1]) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.top_k(frame, every=10, query_block=blocks[0], block=blocks[1]).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10, 5)


def test_few_or_no_rows(spark):
    rows = [(0, [0.5, 0.1]), (1, [0.25, 1.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest.top_k(frame).collect()] == [(0, 1, 1, 128 * 64 + 25 * 256)]
    assert nearest.top_k(frame.limit(0)).count() == 0
    assert nearest.top_k(frame.where("vec_id = 1")).count() == 0
