"""Language identification with a linear-chain conditional random field.

Every word of a text gets a label, so a text may switch languages.  A word's own
evidence comes from its affixes, its character n-grams and whether it is in the
lexicon of the training sample; learned transition weights say how likely the
next word stays in the language.  Forward-backward gives every word's label
probabilities, and a document's language is the one that holds most of its words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import small

WORD = re.compile(r"[^\W\d_]+")
#: Characters such as ½, ² or Ⅷ, which the pattern takes for letters though they are none.
NUMERALS = frozenset(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
BLANKS = dict.fromkeys(map(ord, NUMERALS), " ")
UNKNOWN = "und"


@dataclass
class Model:
    """``weights``: feature row -> language; ``moves``: language -> next word's language."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: frozenset[str]


class Features(dict):
    """Rows of the weight table, by n-gram or lexicon word; filled as they are met."""

    def __init__(self, rows: int, lexicon: frozenset[str]):
        self.rows, self.lexicon = rows, lexicon

    def __missing__(self, feature: str) -> int:
        row = zlib.crc32(feature.encode("utf-8", "surrogatepass")) % self.rows
        if len(self) < 1 << 17:
            self[feature] = row
        return row

    def of(self, word: str) -> list[int]:
        """Bigrams and trigrams of the word with its ends marked, its first and
        last three letters, and the word itself if the lexicon has it."""
        w = f"^{word}$"
        n = len(w)
        found = [self[w[i : i + 2]] for i in range(n - 1)] + [self[w[i : i + 3]] for i in range(n - 2)]
        found += [self[w[:4]], self[w[-4:]]]
        if word in self.lexicon:
            found.append(self["=" + word])
        return found


def word_scores(words: list[str], features: Features, weights: np.ndarray) -> np.ndarray:
    """Evidence of each word for each language: the sum of its features' weights."""
    rows = [features.of(w) for w in words]
    starts = np.cumsum([0, *map(len, rows[:-1])])
    return np.add.reduceat(weights[np.concatenate([np.array(r, np.int32) for r in rows])], starts, axis=0)


def label_shares(scores: np.ndarray, moves: np.ndarray, sizes: np.ndarray, block: int = 64) -> np.ndarray:
    """Mean label probabilities of each sequence, by exact forward-backward.

    ``scores`` holds the words of all sequences one after another, ``sizes`` the
    length (at least 1) of each.  Sequences are cut into blocks.  All blocks
    advance together: first their transfer matrices, which carry the state of a
    sequence from block to block, then the words inside them.
    """
    n = scores.shape[1]
    move = np.exp(moves - moves.max()).astype(np.float32)
    gain = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float32)
    per_sequence = -(-sizes // block)
    last = np.cumsum(per_sequence)
    sequence = np.repeat(np.arange(len(sizes)), per_sequence)
    place = np.arange(last[-1]) - np.repeat(last - per_sequence, per_sequence)
    start = np.repeat(np.cumsum(sizes) - sizes, per_sequence) + place * block
    length = np.minimum(block, np.repeat(sizes, per_sequence) - place * block)
    order = np.argsort(-length, kind="stable")
    first_word = start[order]
    active = np.searchsorted(-length[order], -np.arange(block), "left")  # blocks longer than t words
    scaled = lambda x, axis: x / np.maximum(x.max(axis, keepdims=True), 1e-30)

    transfer = np.broadcast_to(np.eye(n, dtype=np.float32), (len(order), n, n)).copy()
    for t in range(block):
        k = active[t]
        if k:
            step = (transfer[:k].reshape(-1, n) @ move).reshape(k, n, n) * gain[first_word[:k] + t][:, None]
            transfer[:k] = scaled(step, (1, 2))
    by_place = np.empty_like(transfer)
    by_place[order] = transfer

    into, out_of = np.ones((2, len(order), n), np.float32)
    head = last - per_sequence
    for p in range(1, int(per_sequence.max())):
        at = head[per_sequence > p] + p
        into[at] = scaled(np.einsum("ki,kij->kj", into[at - 1], by_place[at - 1]), 1)
        at = last[per_sequence > p] - p
        out_of[at - 1] = scaled(np.einsum("kij,kj->ki", by_place[at], out_of[at]), 1)

    forward, state = np.empty_like(gain), into[order]
    for t in range(block):
        k = active[t]
        if k:
            state[:k] = scaled((state[:k] @ move) * gain[first_word[:k] + t], 1)
            forward[first_word[:k] + t] = state[:k]
    state = out_of[order]
    for t in reversed(range(block)):
        k = active[t]
        if k:
            words = first_word[:k] + t
            forward[words] *= state[:k]
            state[:k] = scaled((state[:k] * gain[words]) @ move.T, 1)
    forward /= np.maximum(forward.sum(1, keepdims=True), 1e-30)
    return np.add.reduceat(forward, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_passages(docs: DataFrame, text: str, lang: str, key: str, documents: int, passages: int = 8, length: int = 40) -> list[tuple[str, list[str]]]:
    """Language and words of random passages: about ``documents`` documents per
    language with ``passages`` each, so the result is small for any corpus."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return []
    at_random = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    share = F.create_map(*[F.lit(x) for pair in counts.items() for x in (pair[0], min(1.0, documents / pair[1]))])
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))
    chosen = known.where(at_random < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(key).alias("key"), words.alias("words"))
    placed = chosen.where(F.size("words") > 0).withColumn("passage", F.explode(F.sequence(F.lit(0), F.lit(passages - 1))))
    start = F.pmod(F.xxhash64("key", "passage"), F.greatest(F.size("words") - length, F.lit(1))) + 1
    return [(r[0], r[1]) for r in placed.select("lang", F.slice("words", start.cast("int"), length)).collect()]


def train(passages: list[tuple[str, list[str]]], rows: int = 1 << 16, steps: int = 80, length: int = 60, seed: int = 7) -> Model:
    """Fits weights and transitions by maximum likelihood.

    Training sequences are spliced from pieces of the passages, so that they
    switch languages as mixed texts do.
    """
    rng = np.random.default_rng(seed)
    passages = sorted(passages)
    languages = sorted({lang for lang, _ in passages})
    n = len(languages)
    seen = Counter(w for _, words in passages for w in words)
    lexicon = frozenset(w for w, times in seen.items() if times > 2)
    vocabulary = {w: i for i, w in enumerate(seen)}
    by_language = [[[vocabulary[w] for w in words] for lang, words in passages if lang == x] for x in languages]

    words, labels = [], []
    total = sum(seen.values())
    while len(words) < total:
        label = int(rng.integers(n))
        passage = by_language[label][rng.integers(len(by_language[label]))]
        a = int(rng.integers(len(passage)))
        piece = passage[a : a + int(rng.integers(5, 41))]
        words += piece
        labels += [label] * len(piece)
    count = max(1, len(words) // length)
    length = min(length, len(words))
    words = np.array(words[: count * length]).reshape(count, length)
    labels = np.array(labels[: count * length]).reshape(count, length)

    features = Features(rows, lexicon)
    lists = [features.of(w) for w in vocabulary]
    starts, flat = np.cumsum([0, *map(len, lists[:-1])]), np.concatenate([np.array(x) for x in lists])
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    weights, moves = np.zeros((rows, n)), np.zeros((n, n))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    true_moves = np.zeros((n, n))
    np.add.at(true_moves, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    for step in range(1, steps + 1):
        scores = np.add.reduceat(weights[flat], starts, axis=0)
        gain = np.exp(scores - scores.max(1, keepdims=True))[words]
        move = np.exp(moves)
        alpha, beta = np.empty_like(gain), np.ones_like(gain)
        alpha[:, 0] = move.sum(0) * gain[:, 0]
        for t in range(length):
            if t:
                alpha[:, t] = (alpha[:, t - 1] @ move) * gain[:, t]
            alpha[:, t] /= alpha[:, t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            beta[:, t] = (beta[:, t + 1] * gain[:, t + 1]) @ move.T
            beta[:, t] /= beta[:, t].sum(1, keepdims=True)
        expected = alpha * beta
        expected /= expected.sum(2, keepdims=True)
        before, after = alpha[:, :-1].reshape(-1, n), (beta[:, 1:] * gain[:, 1:]).reshape(-1, n)
        before = before / np.maximum(((before @ move) * after).sum(1, keepdims=True), 1e-300)
        expected_moves = (before.T @ after) * move
        wrong = -expected
        np.put_along_axis(wrong, labels[..., None], np.take_along_axis(wrong, labels[..., None], 2) + 1, 2)
        per_word = np.stack([np.bincount(words.ravel(), wrong[..., k].ravel(), len(lists)) for k in range(n)], 1)
        up_weights = np.stack([np.bincount(flat, per_word[owner, k], rows) for k in range(n)], 1) / words.size - 1e-6 * weights
        up_moves = (true_moves - expected_moves) / words.size
        for at, (value, up) in enumerate(((weights, up_weights), (moves, up_moves))):
            mean, square = state[2 * at], state[2 * at + 1]
            mean += 0.1 * (up - mean)
            square += 0.01 * (up * up - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(languages, weights.astype(np.float32), moves.astype(np.float32), lexicon)


def words_of(text: str) -> list[str]:
    """The runs of letters of ``text`` in lower case."""
    text = text.lower()
    if not text.isascii() and not NUMERALS.isdisjoint(text):
        text = text.translate(BLANKS)
    return WORD.findall(text)


class Labeller:
    """Applies a model to texts; keeps the scores of words met before."""

    def __init__(self, model: Model, keep: int = 300_000):
        self.model, self.keep = model, keep
        self.features = Features(len(model.weights), model.lexicon)
        self._forget()

    def _forget(self) -> None:
        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                self[word] = len(self)
                return self[word]

        self.numbers, self.scores = Numbers(), np.empty((0, len(self.model.languages)), np.float32)

    def shares(self, texts: list[str | None], at_once: int = 500_000) -> np.ndarray:
        """Share of each language in each text's words; zeros for a text without letters."""
        out, waiting, total = np.zeros((len(texts), len(self.model.languages))), [], 0
        for i, text in enumerate(texts):
            found = words_of(text) if text else []
            if found:
                waiting.append((i, np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found))))
                total += len(found)
            if waiting and (total >= at_once or i == len(texts) - 1):
                new = list(self.numbers)[len(self.scores) :]
                if new:
                    self.scores = np.concatenate([self.scores, word_scores(new, self.features, self.model.weights)])
                sizes = np.array([len(words) for _, words in waiting])
                scores = self.scores[np.concatenate([words for _, words in waiting])]
                out[[i for i, _ in waiting]] = label_shares(scores, self.model.moves, sizes)
                waiting, total = [], 0
                if len(self.numbers) > self.keep:
                    self._forget()
        return out


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the words that the
    language holds.

    ``und`` and 0 for a text that is NULL or has no letter, and for all texts if
    there is no model.  ``text`` may name a field of a struct.  Only it is looked at.  Nothing is shuffled; the
    model's size does not depend on the corpus.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(shared.value)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in small(batches, 1024):
            column, *fields = text.split(".")
            texts = batch.column(column)
            for name in fields:
                texts = texts.field(name)
            shares = labeller.shares(texts.to_pylist())
            best, score = shares.argmax(1), np.clip(shares.max(1), 0, 1)
            found = [pa.array(names[np.where(score > 0, best, len(names) - 1)], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", documents: int = 250) -> Model | None:
    """A model from about ``documents`` labelled documents per language; None
    if no row has both a text and a language."""
    passages = training_passages(docs, text, lang, key, documents)
    return train(passages) if passages else None
