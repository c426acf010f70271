"""Similar n-gram sets against comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinelake.llm import jaccard


def plain_set(text: str | None, n: int = 3) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def plain_components(docs: list[tuple[int, str | None]], percent: int = 90) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in docs}
    component = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in ids}


def edited_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts made up for the test: groups of copies with a few changed words, a
    passage that many share, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    passage = draw.choices(words, k=40)
    texts: list[str | None] = [None, "", " \t ", "one", "ONE", "one two", "a b c", "a b c", "É b c", "é b c", "x " * 5000]
    for length in (10, 11, 12, 20, 45, 150, 700, 3000):
        base = draw.choices(words, k=length)
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, length // 50))):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice([[], [draw.choice(words)], [copy[at], draw.choice(words)]])
            texts.append(" ".join(copy))
    texts += [" ".join(passage + draw.choices(words, k=k)) for k in range(3, 40)]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_rows", [512, 5])
def test_components_equal_those_of_all_pairs(spark, block_rows):
    docs = edited_texts(block_rows)
    found = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), block_rows=block_rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain_components(docs)


def test_rows_without_an_id_and_extra_columns(spark):
    docs = [(None, "a b c d", 1), (4, "a b c d", 2), (2, "A b  c d", 3), (9, None, None)]
    found = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string, keys int"))
    assert sorted(found.collect(), key=str) == sorted([(None, 2, None), (4, 2, 2), (2, 2, 2), (9, 0, 9)], key=str)


def test_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_sets_share_a_key():
    """Sets at the edge of the wanted similarity, of all sizes."""
    draw, classes = np.random.default_rng(5), jaccard.size_classes(90)
    for size in [9, 10, 11, 15, 19, 20, 28, 40, 77, 150, 400, 2500] * 40:
        one = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        size = len(one)
        lost = int(draw.integers(0, size // 10 + 1))
        gained = max(g for g in range(size) if 100 * (size - lost) >= 90 * (size + g)) if 100 * (size - lost) >= 90 * size else None
        if gained is None:
            continue
        other = np.unique(np.concatenate([one[draw.permutation(size)[lost:]], draw.integers(0, 2**63, gained).astype(np.uint64)]))
        keys = [set(jaccard.fragment_keys(s, 90, classes).tolist()) for s in (one, other)]
        assert keys[0] & keys[1] or np.array_equal(one, other)
