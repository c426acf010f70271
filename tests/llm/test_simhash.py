"""SimHash fingerprints, bit-sliced distances and components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cinelake.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, radius=4):
    """Smallest position reachable, by comparing all pairs."""
    label = list(range(len(fps)))
    near = [[j for j in range(len(fps)) if bin(fps[i] ^ fps[j]).count("1") <= radius] for i in range(len(fps))]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min(label[j] for j in others)
            changed |= low < label[i]
            label[i] = min(label[i], low)
    return label


def test_fingerprints_follow_the_definition():
    for text in [None, "", " \n", "one", "One two", "a b c d", "A B c D e f g", "x " * 50, "Überall É x y\x0bz w v"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


@pytest.mark.parametrize("radius", [1, 3, 4, 7])
def test_bit_slices_find_every_close_pair(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    rows = [int(c) for c in centres]
    for _ in range(500):
        value = rows[rng.integers(len(rows))]
        for b in rng.integers(0, 64, rng.integers(1, 8)):
            value ^= 1 << int(b)
        rows.append(value)
    rows = np.array(sorted(set(rows)), np.uint64)
    cut = sorted({0, 5, 6, 130, len(rows)})
    ends = np.concatenate([np.full(b - a, b) for a, b in zip(cut, cut[1:])])
    a, b = simhash.spanning_links(rows, ends, radius, at_once=50)
    for low, high in zip(cut, cut[1:]):
        part = [int(x) for x in rows[low:high]]
        links = [(part.index(int(x)), part.index(int(y))) for x, y in zip(a, b) if int(x) in part]
        parent = list(range(len(part)))
        for _ in part:
            for x, y in links:
                parent[x] = parent[y] = min(parent[x], parent[y])
        want = components(part, radius)
        assert len(set(zip(parent, want))) == len(set(want)) == len(set(parent))


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_components_equal_brute_force(spark, block_rows):
    rng = random.Random(3)
    fps = [rng.getrandbits(64) for _ in range(6)] + [0, (1 << 64) - 1]
    for _ in range(150):
        fp = rng.choice(fps)
        for _ in range(rng.randint(0, 5)):
            fp ^= 1 << rng.randrange(64)
        fps.append(fp)
    rows = [(i, fp - (1 << 64) if fp >> 63 else fp) for i, fp in enumerate(fps)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long"), block_rows=block_rows).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(components(fps)))


def test_one_document_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base), (3, base + " end"), (3, base + " end"), (9, None), (8, ""), (None, "alone and without an id"), (5, "quite another text here"), (5, "quite another text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.one_of_each(docs).collect()
    assert Counter(r.doc_id for r in kept) == Counter([3, 8, None, 5])
    assert simhash.one_of_each(docs.limit(0)).count() == 0
