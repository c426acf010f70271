"""Near-duplicate text detection with MinHash and banding (locality-sensitive
hashing), verified by exact Jaccard similarity.

Each text becomes the set of its 3-word shingles, hashed to 64 bits.  Each of
``bands * rows`` hash functions keeps its minimum over the set (the MinHash
signature); texts whose signatures agree on every row of some band become
candidate pairs, and only candidates are compared exactly.  With 20 bands of
5 rows a pair of similarity 0.9 is a candidate with probability above
0.9999 and a pair of similarity 0.5 with probability about 0.47, so the exact
check sees few pairs beyond the true ones.

Shingling and signatures run per text in Arrow batches with numpy; pairing,
shuffling and verification are Spark joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.workspace import stored

_WORD = regex.compile(r"\p{L}+")


def shingle_hashes(text: str | None, size: int = 3) -> np.ndarray:
    """Distinct 64-bit hashes of the ``size``-word shingles of a text's
    case-folded letter runs; empty when it has fewer words."""
    if not text:
        return np.empty(0, dtype=np.int64)
    words = [w.casefold() for w in _WORD.findall(text)]
    if len(words) < size:
        return np.empty(0, dtype=np.int64)
    grams = {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
    return np.array(sorted(xxhash.xxh64_intdigest(g) - (1 << 63) for g in grams), dtype=np.int64)


def _coefficients(n: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 1 << 63, size=n, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 1 << 63, size=n, dtype=np.uint64)
    return a, b


def band_buckets(hashes: np.ndarray, bands: int = 20, rows: int = 5) -> list[int]:
    """The ``bands`` bucket hashes of a set's MinHash signature.

    Each of the ``bands * rows`` hash functions is multiply-shift hashing
    (odd ``a``, arithmetic modulo 2**64, high 32 bits kept).
    """
    a, b = _coefficients(bands * rows)
    x = hashes.view(np.uint64)[None, :]
    signature = ((a[:, None] * x + b[:, None]) >> np.uint64(32)).min(axis=1)
    return [
        xxhash.xxh64_intdigest(signature[i * rows : (i + 1) * rows].tobytes(), seed=i) - (1 << 63)
        for i in range(bands)
    ]


def text_signatures(text: Column, bands: int = 20, rows: int = 5, size: int = 3) -> Column:
    """``struct<shingles: array<bigint>, buckets: array<bigint>>`` per text."""

    @F.pandas_udf("shingles array<bigint>, buckets array<bigint>")
    def signatures(texts: pd.Series) -> pd.DataFrame:
        sh, bk = [], []
        for t in texts:
            h = shingle_hashes(t, size)
            sh.append(h)
            bk.append(band_buckets(h, bands, rows) if len(h) else [])
        return pd.DataFrame({"shingles": sh, "buckets": bk})

    return signatures(text)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union)


def similar_pairs(texts: DataFrame, key: str, column: str, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs ``a < b`` of keys whose texts' shingle sets have Jaccard
    similarity at least ``threshold``, with the similarity."""
    sig = texts.select(key, text_signatures(F.col(column), bands, rows).alias("s")).select(key, "s.shingles", "s.buckets")
    # Written before anything reads it: the signatures are used four times.
    sig = stored(sig, "text-signatures").where(F.size("shingles") > 0)
    banded = sig.select(key, F.posexplode("buckets").alias("band", "bucket"))
    a = banded.select(F.col(key).alias("a"), "band", "bucket")
    b = banded.select(F.col(key).alias("b"), "band", "bucket")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = sig.select(F.col(key).alias("a"), F.col("shingles").alias("sa"))
    sb = sig.select(F.col(key).alias("b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "a").join(sb, "b").withColumn("similarity", jaccard(F.col("sa"), F.col("sb")))
    return scored.where(F.col("similarity") >= threshold).select("a", "b", "similarity")
