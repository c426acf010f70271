"""Targets against a plain loop; rounding against its guarantees."""

import random
from collections import Counter, defaultdict

import pytest

from cinelake.llm import mixing


def plain_targets(sizes):
    """Shares 150% of all sizes by weight; stops at twice a source's size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, rest = dict.fromkeys(names, 0.0), set(names), 1.5 * sum(sizes.values())
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - 2 * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2 * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["hot"] * 9 + ["b", "é", "a", None])) for i in range(3000)]
    rows += [(None, None, "a"), (5, None, None), (6, "", "only empty"), (7, "x y", "b"), (7, "x y", "b"), (8, "long " * 20000, "hot")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", mixing.F.lit("clash")).repartition(5)


@pytest.mark.parametrize("chunk,fan_in", [(4096, 64), (50, 3)])
def test_sources_meet_their_targets(docs, chunk, fan_in):
    rows = mixing.mix(docs, chunk=chunk, fan_in=fan_in).collect()
    assert len(rows) == docs.count()
    sizes, got, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        got[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    want = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(got[s] - want[s]) <= largest[s] + 1e-6


def test_reruns_agree_whatever_the_partitions(docs):
    first, again = (sorted((str(r.doc_id), r.size, r.copies) for r in mixing.mix(d, chunk=64).collect()) for d in (docs, docs.repartition(3, "text")))
    assert first == again


def test_rounding_keeps_expectations():
    rng, n = random.Random(1), 4000
    total = [0.0] * 5
    for _ in range(n):
        copies, left = mixing.round_pairs([0] * 5, [3, 1, 7, 2, 5], [0.3, 1.6, 0.5, 0.25, 0.8], [rng.random() for _ in range(5)])
        assert len(left) <= 1 and sum(s * c for s, c in zip([3, 1, 7, 2, 5], copies)) == pytest.approx(10.5)
        total = [t + c for t, c in zip(total, copies)]
    assert [t / n for t in total] == pytest.approx([0.3, 1.6, 0.5, 0.25, 0.8], abs=0.04)


def test_rows_taken_and_empty_tables(docs):
    mixed = mixing.mix(docs)
    assert mixing.taken(mixed).count() == mixed.agg(mixing.F.sum("copies")).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rows_are_taken_as_often_as_the_mix_says(spark):
    rows = [(i, f"{'w ' * (i % 9)}", "ab"[i % 2], i) for i in range(60)] + [(5, "same row", None, 1)] * 7 + [(None, None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = Counter(map(tuple, mixing.mixed_rows(docs).collect()))
    short = mixing.mix(docs.drop("copies"), carry_text=True)
    words = {s: sum(len((r[1] or "").split()) * n for r, n in got.items() if r[2] == s) for s in ("a", "b", None)}
    targets = {r.source: r.target for r in short.select("source", "target").distinct().collect()}
    assert set(got) <= set(rows) and all(abs(words[s] - targets[s]) <= 8 for s in words)
    assert all(n <= 2 * rows.count(r) for r, n in got.items())
