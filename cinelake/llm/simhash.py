"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked.  By the pigeonhole principle, linked fingerprints agree in at least two
of ``radius + 2`` blocks of bits, so only those that share two blocks meet.
There they are compared vertically: plane ``b`` holds bit ``b`` of 64
fingerprints in one machine word, so one operation advances 64 distances at
once.  Distances are kept in carry-save counters that overflow just above the
radius, and a word is abandoned as soon as all of its distances have overflowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import small
from cinelake.operators.components import connected_components
from cinelake.operators.membership import possible_members
from cinelake.workspace import stored

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the shingles of ``text``, repeats included.

    Words are runs of characters other than space and TAB to CR, with A-Z in
    lower case.  A text of fewer words than a shingle is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones, step = np.zeros(64, np.int64), 1 << 16
    for k in range(0, len(ends), step):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[k : k + step], ends[k : k + step])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, carry_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (the 64 bits as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 1024):
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(text)], np.uint64).view(np.int64)
            rest = batch if carry_text else batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found)], names=[*rest.schema.names, "fingerprint"])

    docs = docs.drop("fingerprint")
    kept = [f for f in docs.schema.fields if carry_text or f.name != text]
    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("fingerprint", T.LongType())]))


def shared_blocks(fingerprint: Column, radius: int) -> Column:
    """One number per pair of blocks of bits; fingerprints within ``radius`` of
    each other have one of these numbers in common."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = list(zip(edges, edges[1:]))
    keys = []
    for table, ((a, b), (c, d)) in enumerate(combinations(blocks, 2)):
        one = F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1)
        two = F.shiftrightunsigned(fingerprint, c).bitwiseAND((1 << (d - c)) - 1)
        keys.append(F.lit(table).cast("long") * (1 << 48) + one * (1 << (d - c)) + two)
    return F.array(*keys)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """64 rows of words: bit ``r % 64`` of word ``r // 64`` in row ``b`` is bit
    ``b`` of fingerprint ``r``."""
    padded = np.zeros(-(-len(fingerprints) // 64) * 64, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def low_bits(n: np.ndarray) -> np.ndarray:
    """Words whose lowest ``n`` bits are set, 0 to 64."""
    n = np.clip(n, 0, 64)
    return np.where(n == 64, ALL, (ONE << (n % 64).astype(np.uint64)) - ONE)


def close_lanes(planes: np.ndarray, rows: np.ndarray, row: np.ndarray, word: np.ndarray, skip: np.ndarray, radius: int):
    """Compares fingerprint ``row[k]`` with the 64 in ``word[k]``, for every ``k``.

    ``skip`` marks lanes that do not count.  Returns the surviving ``row``,
    ``word`` and words with a bit for every fingerprint within ``radius``.
    """
    width = radius.bit_length()
    start = (1 << width) - radius - 1  # radius + 1 differences overflow the counter
    counters = [np.full(len(row), ALL if start >> c & 1 else 0, np.uint64) for c in range(width)]
    over = skip
    for b in range(0, 64, 2):
        bits = rows[row] >> np.uint64(b)
        one = planes[b][word] ^ (np.uint64(0) - (bits & ONE))
        two = planes[b + 1][word] ^ (np.uint64(0) - (bits >> ONE & ONE))
        half = counters[0] ^ one
        carry = (counters[0] & one) | (half & two)
        counters[0] = half ^ two
        for c in range(1, width):
            counters[c], carry = counters[c] ^ carry, counters[c] & carry
        over = over | carry
        if b % 8 == 6:
            alive = over != ALL
            if 2 * np.count_nonzero(alive) < len(alive):
                row, word, over = row[alive], word[alive], over[alive]
                counters = [c[alive] for c in counters]
    return row, word, ~over


def spanning_links(rows: np.ndarray, ends: np.ndarray, radius: int, at_once: int = 1 << 14) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` of each other.

    ``rows`` holds runs of fingerprints, and ``ends`` where the run of each row
    ends; only rows of one run are compared.  A run with many close pairs gives
    one link fewer than it has rows, and not all pairs.
    """
    planes, index, parent = bit_planes(rows), np.arange(len(rows)), np.arange(len(rows))
    first = (index + 1) // 64
    words = np.where(ends > index + 1, (ends - 1) // 64 - first + 1, 0)
    total = np.cumsum(words)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    at = 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + at_once, "right")))
        row = np.repeat(index[at:stop], words[at:stop])
        offset = np.arange(len(row)) - np.repeat(total[at:stop] - words[at:stop] - (total[at - 1] if at else 0), words[at:stop])
        word = first[row] + offset
        skip = ~(low_bits(ends[row] - 64 * word) & ~low_bits(row + 1 - 64 * word))
        row, word, close = close_lanes(planes, rows, row, word, skip, radius)
        some = close != 0
        if some.any():
            cell, lane = np.nonzero(np.unpackbits(close[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a, b = parent[row[some][cell]], parent[64 * word[some][cell] + lane]
            for x, y in np.unique(np.stack([a, b], 1)[a != b], axis=0).tolist():
                x, y = root(x), root(y)
                parent[max(x, y)] = min(x, y)
            while not np.array_equal(up := parent[parent], parent):
                parent = up
        at = stop
    linked = parent != index
    return rows[linked], rows[parent[linked]]


def close_links(fingerprints: DataFrame, radius: int = 4, block_rows: int = 4096) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``radius``.

    ``fingerprints`` has one row per value.  A bucket of more than ``block_rows``
    fingerprints is dealt into blocks, and every two blocks meet in a task of
    their own, so no task holds more than two blocks of a bucket.
    """
    keyed = fingerprints.select("fingerprint", F.explode(shared_blocks(F.col("fingerprint"), radius)).alias("key"))
    large = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
    large = stored(large.select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "large-buckets")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = keyed.join(large, "key", "left").select(
        "fingerprint", "key", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    cell = ["key", "low", "high"]
    cells = dealt.select("fingerprint", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(new)
            run_ends = np.append(starts[1:], len(rows))
            sizes = run_ends - starts
            several = np.repeat(sizes > 1, sizes)
            rows, sizes = rows[several], sizes[sizes > 1]
            a, b = spanning_links(rows, np.repeat(np.cumsum(sizes), sizes), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held = None
        for batch in batches:
            table = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ["fingerprint", *cell]])
            table = table if held is None else np.concatenate([held, table], 1)
            new = np.append(True, (table[1:, 1:] != table[1:, :-1]).any(0)) if table.shape[1] else np.zeros(0, bool)
            last = int(np.flatnonzero(new)[-1]) if len(new) else 0  # its run may go on in the next batch
            if last:
                yield links(table[0, :last].view(np.uint64), new[:last])
            held = table[:, last:]
        if held is not None and held.shape[1]:
            yield links(np.ascontiguousarray(held[0]).view(np.uint64), np.arange(held.shape[1]) == 0)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "a long, b long")


def near_duplicates(marked: DataFrame, doc_id: str = "doc_id", radius: int = 4, block_rows: int = 4096) -> DataFrame:
    """``marked`` (rows with a ``fingerprint``) with ``component_id``, the smallest
    ``doc_id`` that can be reached over links of at most ``radius`` bits.

    Equal fingerprints are collapsed before anything is compared.  Rows without
    a ``doc_id`` belong to the component of their fingerprint; if none of it has
    one, ``component_id`` is NULL.  Read ``marked`` from a written table: it is
    used several times.
    """
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    groups = connected_components(close_links(distinct, radius, block_rows)).withColumnRenamed("node", "fingerprint")
    smallest = distinct.join(groups, "fingerprint").groupBy("component").agg(F.min("first_id").alias("smallest"))
    ids = distinct.join(groups.join(smallest, "component"), "fingerprint", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("smallest")).alias("component_id")
    )
    return marked.drop("component_id").join(stored(ids, "component-ids"), "fingerprint")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of every group the row with the smallest
    ``doc_id`` stays (one of them if several rows have it).

    Rows are known by two hashes of id and text, so only hashes are written and
    compared, and the texts are filtered where they lie.
    """
    key = ["_key", "_check"]
    keyed = docs.withColumns({"_key": F.xxhash64(doc_id, text), "_check": F.xxhash64(F.lit(1), text, doc_id)})
    marked = with_fingerprints(keyed.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), *key), "text", shingle, carry_text=False)
    grouped = stored(near_duplicates(stored(marked, "document-fingerprints"), "id", radius), "grouped-documents")
    # Components without any id are told apart by their fingerprint.
    group = ["component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("_alone")]
    first = F.min(F.struct(F.col("id").isNull().alias("n"), "id", *key)).alias("first")
    stays = grouped.groupBy(*group).agg(first).select("first._key", "first._check", F.lit(True).alias("stays"))
    rows = grouped.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).join(stays, key, "left")
    # Neither the rows that leave nor those that stay but stand there several times.
    apart = stored(rows.where("stays is null or n > 1").select(*key, F.col("stays").isNotNull().alias("repeated")), "near-copies")
    marked = possible_members(keyed, apart, key, "_possible")
    near, clear = marked.where("_possible"), marked.where("not _possible")  # texts that need no comparison are not shuffled
    repeated = near.join(apart.where("repeated"), key, "left_semi").dropDuplicates(key)
    return clear.unionByName(near.join(apart, key, "left_anti")).unionByName(repeated).drop(*key, "_possible")
