"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 clean, 1 toxic, 2 severely toxic.  One set of word weights
serves all of them; each step to the next grade has a threshold of its own, so
P(grade >= k) = sigmoid(weights * words - threshold k).  The expected severity
is the sum of these probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.workspace import stored

WORD = re.compile(r"[^\W\d_]+")


#: Besides itself, a word counts by its first letters, since insults are inflected.
STEMS = (5, 6, 7)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Terms(dict):
    """Positions in the vocabulary of a word and its stems; filled as words are met."""

    def __init__(self, places: dict[str, int]):
        self.places = places

    def __missing__(self, word: str) -> tuple[int, ...]:
        forms = [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]
        if len(self) > 300_000:
            self.clear()
        found = self[word] = tuple(self.places[f] for f in forms if f in self.places)
        return found

    def count(self, text: str) -> tuple[Counter, int]:
        """How often each term stands in the whole text, and the text's words."""
        words, found = WORD.findall(text.lower()), Counter()
        for word, times in Counter(words).items():
            for place in self[word]:
                found[place] += times
        return found, len(words)


@dataclass
class Model:
    """``places`` and ``weights`` of the terms, the weight of the text's length, and
    the ascending thresholds between grades."""

    places: dict[str, int]
    weights: np.ndarray
    length: float
    thresholds: np.ndarray

    def steps(self, text: str, terms: Terms) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ..."""
        found, n = terms.count(text)
        score = sum(self.weights[place] * math.log1p(times) for place, times in found.items())
        return sigmoid(score + self.length * math.log1p(n) - self.thresholds)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``text, toxic`` of about ``per_class`` documents of either label, chosen by
    hash; repeated labels of a document count as the highest."""
    one = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in one.groupBy("toxic").count().collect()}
    at_random = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 40)) / (1 << 40)
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_class / n)).otherwise(share)
    # A few thousand rows by construction, whatever the tables' size.
    chosen = F.broadcast(one.where(at_random < share))
    return stored(docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "toxicity-sample")


def telling_terms(sample: DataFrame, most: int = 2000, least_docs: int = 4) -> dict[str, float]:
    """The words and stems whose share of documents differs most between the
    labels, with the log of the ratio (above 0: typical of toxic documents)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    terms = sample.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
    total = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    seen = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    ratio = F.log((F.col("t") + 0.5) / (total[0] + 1.0)) - F.log((F.col("c") + 0.5) / (total[1] + 1.0))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    ranked = seen.where(F.col("t") + F.col("c") >= least_docs).select("term", ratio.alias("ratio"), F.abs(ratio / error).alias("z"))
    return {r.term: r.ratio for r in ranked.where("z > 4").orderBy(F.desc("z"), "term").limit(most).collect()}


def fit(counts: np.ndarray, grades: np.ndarray, steps: int = 400, penalty: float = 0.0003) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades."""
    top = int(grades.max())
    weights, thresholds = np.zeros(counts.shape[1]), np.arange(1.0, top + 1)
    moments = [np.zeros(len(weights) + top), np.zeros(len(weights) + top)]
    for step in range(1, steps + 1):
        at_least = sigmoid((counts @ weights)[:, None] - thresholds)
        # P(grade) is a difference of neighbouring steps; so is its gradient.
        edge = np.column_stack([np.ones(len(grades)), at_least, np.zeros(len(grades))])
        rows = np.arange(len(grades))
        chance = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-9)
        slope = edge * (1 - edge)
        lower, upper = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        up = np.concatenate([(lower - upper) @ counts / len(grades) - penalty * weights, np.zeros(top)])
        for k in range(top):
            up[len(weights) + k] = (upper[grades == k].sum() - lower[grades == k + 1].sum()) / len(grades)
        moments = [0.9 * moments[0] + 0.1 * up, 0.99 * moments[1] + 0.01 * up * up]
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights + move[: len(weights)], np.maximum.accumulate(thresholds + move[len(weights) :])
    return weights, thresholds


def learn(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Model | None:
    """A model from a sample of labelled documents; None without both labels.

    The labels only tell toxic from clean.  A first fit orders the toxic documents
    by their evidence; the upper half of them is graded severe.
    """
    sample = labelled_sample(docs, labels, per_class)
    ratios = telling_terms(sample) if sample.select("toxic").distinct().count() > 1 else {}
    if not ratios:
        return None
    places = {term: i for i, term in enumerate(sorted(ratios))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, numbers = Terms(places), pa.list_(pa.int64())
        for batch in batches:
            found = [terms.count(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([list(c) for c, _ in found], numbers), pa.array([list(c.values()) for c, _ in found], numbers), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns], names=["toxic", "terms", "times", "length"])

    rows = sorted(sample.mapInArrow(count, "toxic int, terms array<long>, times array<long>, length long").collect())
    counts = np.zeros((len(rows), len(places) + 1))
    for row, r in zip(counts, rows):
        row[r.terms] = r.times
        row[-1] = r.length
    features, toxic = np.log1p(counts), np.array([r.toxic > 0 for r in rows])
    score = features @ fit(features, toxic.astype(int))[0]
    weights, thresholds = fit(features, np.where(toxic, 1 + (score > np.median(score[toxic])), 0))
    return Model(places, weights[:-1], float(weights[-1]), thresholds)


def grade(docs: DataFrame, model: Model | None, text: str = "text", carry_text: bool = True) -> DataFrame:
    """``docs`` with ``severity`` (expected grade), ``toxic_chance`` and ``toxic``
    (a chance over one half).

    0 and false for a NULL or empty text and without a model.
    """
    docs = docs.drop("severity", "toxic_chance", "toxic")
    kept = [f for f in docs.schema.fields if carry_text or f.name != text]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        terms = Terms(fitted.places if fitted else {})
        for batch in batches:
            steps = [fitted.steps(t.as_py(), terms) if fitted and t.as_py() else np.zeros(1) for t in batch.column(text)]
            rest = batch if carry_text else batch.drop_columns([text])
            columns = [pa.array([float(s.sum()) for s in steps]), pa.array([float(s[0]) for s in steps]), pa.array([bool(s[0] > 0.5) for s in steps])]
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], names=[*rest.schema.names, "severity", "toxic_chance", "toxic"])

    added = [T.StructField("severity", T.DoubleType()), T.StructField("toxic_chance", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    return docs.mapInArrow(run, T.StructType([*kept, *added]))
