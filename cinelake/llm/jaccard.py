"""Documents that share almost all of their word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes.  The order is cut into
fragments, and what two documents have in common is counted fragment by
fragment and summed per pair of documents.

Only pairs that can reach the wanted similarity are counted.  Two such sets
differ in a known number of n-grams at most, so when the order is cut into more
fragments than that, they agree completely in one of them.  Documents that
agree in a fragment form candidate groups, and only inside these are overlaps
counted.  This loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.batches import small
from cinelake.operators.components import connected_components
from cinelake.operators.membership import possible_members
from cinelake.workspace import stored

U = np.uint64
#: A fragment in which a document has fewer n-grams says little about it.
THIN = 3
#: Cuts of the order that are tried for a document with many thin fragments.
CUTS = 6
#: N-grams of one document and fragment that are compared at once, on average.
SEGMENT = 256


def scramble(x: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly over all 64-bit numbers, one to one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def ngram_set(text: str | None, n: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of ``text``.

    Words are runs of characters other than space and TAB to CR, with A-Z in
    lower case.  A text of fewer than ``n`` words is one n-gram; a text without
    words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, U)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words))
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, n, U)
    for k in range(n):
        grams = scramble(grams + hashes[k : len(words) - n + 1 + k])
    return np.unique(grams)


def size_classes(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """First size of each class of set sizes, and in how many n-grams two sets can
    differ if the larger one is of the class and they reach ``percent``."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(starts[-1] * 5 // 4 + 1)
    first = np.array(starts, np.int64)
    return first[:-1], 2 * (first[1:] - 1) * (100 - percent) // (100 + percent)


def fragment_keys(grams: np.ndarray, percent: int, classes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Numbers of which two different sets that reach ``percent`` have one in common.

    Each number stands for all n-grams of one fragment.  Thin fragments are left
    out while enough others remain, and otherwise the order is cut anew.
    """
    first, differences = classes
    own, last = np.searchsorted(first, [len(grams), len(grams) * 100 // percent], "right") - 1
    keys = [np.zeros(0, U)]
    for c in range(max(own, 0), last + 1):
        if not len(grams) or not differences[c]:
            continue  # only equal sets reach the similarity
        spare = int(differences[c] + 1) // 16
        fragments = int(differences[c]) + 1 + spare
        edges = (np.arange(fragments + 1, dtype=U) << U(32)) // U(fragments)
        for cut in range(CUTS):
            order = np.sort(scramble(grams + U(cut))) if cut else grams
            starts = np.searchsorted(order >> U(32), edges)
            total = np.append(U(0), np.cumsum(scramble(order)))
            sums = total[starts[1:]] - total[starts[:-1]]
            full = np.flatnonzero(np.diff(starts) >= (THIN if cut < CUTS - 1 else 0))
            keys.append(scramble(scramble(sums[full] + U(c)) + full.astype(U) * U(CUTS) + U(cut)))
            if fragments - len(full) <= spare:
                break
    return np.concatenate(keys)


def with_ngram_sets(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit digest of the set and its ``keys``, for
    ``docs`` of ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent)
        for batch in small(batches, 1024):
            sizes, digests, keys = [], [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), n)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                keys.append(fragment_keys(grams, percent, classes))
            two = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, U), *keys]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(two[:, 0]), pa.array(two[:, 1]), lists],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    )


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``doc_id, group`` of documents that may be similar to another one of the group.

    ``sets`` has one row per set.  A fragment that very many documents share is
    combined before the shuffle to its smallest ``doc_id``, to which all others link.
    """
    keyed = sets.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    links = keyed.join(shared.select("key", "low").hint("shuffle_hash"), "key").where("doc_id > low").select(F.col("low").alias("a"), F.col("doc_id").alias("b"))
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def overlap_cells(docs: DataFrame, members: DataFrame, n: int, block_rows: int) -> DataFrame:
    """The n-grams of all ``members``, one row per document, fragment and cell.

    A group of more than ``block_rows`` documents is dealt into blocks, and every
    two blocks meet in a cell of their own.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("docs"), F.max("n_shingles").alias("longest"), F.sum("n_shingles").alias("grams"))
    blocks = F.greatest(F.ceil(F.col("docs") / block_rows), F.ceil(F.col("grams") / (block_rows * 4096))).cast("int")
    plan = sizes.select("group", blocks.alias("blocks"), F.ceil(F.col("longest") / SEGMENT).cast("int").alias("fragments"))
    dealt = members.join(plan, "group").select("doc_id", "group", "blocks", "fragments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 64):
            out: list[list] = [[] for _ in range(7)]
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "group", "blocks", "fragments", "text")]
            for doc_id, group, blocks, fragments, text in zip(*columns):
                grams = ngram_set(text, n)
                digest = xxhash.xxh3_64_intdigest(grams.tobytes())
                at = (grams >> U(32)) * U(fragments) >> U(32)
                cuts = np.searchsorted(at, np.arange(fragments + 1, dtype=U))
                for f in np.flatnonzero(np.diff(cuts)).tolist():
                    row = doc_id, group, blocks, f, digest >> 1, len(grams), grams[cuts[f] : cuts[f + 1]].view(np.int64)
                    for column, value in zip(out, row):
                        column.append(value)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["doc_id", "group", "blocks", "fragment", "row", "n", "grams"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = possible_members(texts, members, ["doc_id"]).where("possible").drop("possible").join(dealt, "doc_id")
    segments = texts.mapInArrow(run, "doc_id long, group long, blocks int, fragment int, row long, n long, grams array<long>")
    own = F.pmod(F.col("row"), F.col("blocks")).cast("int")
    spread = segments.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    return spread.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fragment", "own", "doc_id", "row", "n", "grams")


class Cell:
    """Overlaps of the documents of two blocks, summed over the fragments."""

    def __init__(self) -> None:
        self.index: dict[int, int] = {}
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.own: list[int] = []
        self.counts = np.zeros((0, 0), np.int32)

    def add(self, rows: list[int], ids: list[int], sizes: list[int], own: list[int], grams: np.ndarray, lengths: np.ndarray, at_once: int = 2048) -> None:
        """Counts what the documents have in common in one fragment, or a part of it
        that holds all rows of its n-grams."""
        for row, doc_id, size, block in zip(rows, ids, sizes, own):
            if row not in self.index:
                self.index[row] = len(self.ids)
                self.ids.append(doc_id)
                self.sizes.append(size)
                self.own.append(block)
        if len(self.ids) > len(self.counts):
            room = np.zeros((2 * len(self.ids),) * 2, np.int32)
            room[: len(self.counts), : len(self.counts)] = self.counts
            self.counts = room
        here = np.array([self.index[r] for r in rows])
        _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
        doc = np.repeat(np.arange(len(here)), lengths)
        several = times[gram] > 1
        column = (np.cumsum(times > 1) - 1)[gram[several]]
        doc = doc[several]
        total = np.zeros((len(here), len(here)), np.float32)
        for start in range(0, int(column.max()) + 1 if len(column) else 0, at_once):
            part = (column >= start) & (column < start + at_once)
            holds = np.zeros((len(here), at_once), np.float32)
            holds[doc[part], column[part] - start] = 1
            total += holds @ holds.T
        self.counts[np.ix_(here, here)] += total.astype(np.int32)

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that connect all documents of similar sets, one fewer than each
        connected part has documents."""
        size, own, k = np.array(self.sizes), np.array(self.own), len(self.ids)
        common = self.counts[:k, :k].astype(np.int64)
        close = 100 * common >= percent * (size[:, None] + size[None, :] - common)
        if own.min() != own.max():
            close &= own[:, None] != own[None, :]  # pairs of one block meet in its own cell
        found, left = [], np.ones(k, bool)
        for root in range(k):
            if not left[root]:
                continue
            left[root], front = False, np.array([root])
            while len(front):
                front = np.flatnonzero(close[front].any(0) & left)
                left[front] = False
                found += [(self.ids[root], self.ids[i]) for i in front.tolist()]
        return found


def similar_links(cells: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between documents of one cell whose sets reach ``percent``."""
    cell = ["group", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        def pieces() -> Iterator[tuple[tuple, pa.Table]]:
            """One fragment of one cell at a time, whatever batches it lies in."""
            held, key = [], None
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy() for c in [*cell, "fragment"]], 1)
                starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
                for a, b in zip(starts, starts[1:]):
                    if b > a:
                        if held and key != tuple(keys[a].tolist()):
                            yield key, pa.Table.from_batches(held)
                            held = []
                        key = tuple(keys[a].tolist())
                        held.append(batch.slice(a, b - a))
            if held:
                yield key, pa.Table.from_batches(held)

        at, sums = None, Cell()
        for key, table in pieces():
            if at is not None and key[:3] != at:
                yield rows(sums.links(percent))
                sums = Cell()
            at = key[:3]
            grams = table.column("grams").combine_chunks()
            grams = grams if isinstance(grams, pa.ListArray) else pa.concat_arrays(grams.chunks)
            lengths = grams.value_lengths().to_numpy()
            values = [table.column(c).to_pylist() for c in ("row", "doc_id", "n", "own")]
            sums.add(*values, grams.flatten().to_numpy(), lengths)
        if at is not None:
            yield rows(sums.links(percent))

    return cells.repartition(*cell).sortWithinPartitions(*cell, "fragment").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90, block_rows: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Two documents link when their sets of word n-grams have ``percent`` of their
    union in common; ``component_id`` is the smallest ``doc_id`` that links lead
    to, the document's own included.  Documents without words link with nothing.
    Rows without a ``doc_id`` take no part and have no component.  A ``doc_id``
    should stand on one row; rows that share one may be joined through it.

    Equal sets are collapsed first, so copies are never paired with each other.
    """
    marked = stored(with_ngram_sets(docs, n, percent), "ngram-sets")
    alike = ["set_a", "set_b"]
    firsts = marked.where("n_shingles > 0 and doc_id is not null").groupBy(*alike).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "distinct-sets")
    sets = marked.where("n_shingles > 0").join(firsts.select(F.col("first_id").alias("doc_id"), *alike), ["doc_id", *alike], "left_semi")
    groups = stored(candidate_groups(sets), "candidate-groups")
    members = stored(groups.join(sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"), "candidates")
    links = similar_links(overlap_cells(docs, members, n, block_rows), percent)
    found = connected_components(links)
    smallest = found.groupBy("component").agg(F.min("node").alias("smallest"))
    ends = found.join(smallest, "component").select(F.col("node").alias("first_id"), "smallest")
    ids = stored(firsts.join(ends, "first_id", "left").select(*alike, F.coalesce("smallest", "first_id").alias("linked_id")), "component-ids")
    # Empty sets all have the same digest but link with nothing.
    return marked.join(ids, alike, "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("linked_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
