"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.3 times its size asks for 1.3 copies of each of its
documents.  Rounding each document on its own would miss the target by chance.
Here two documents with a fractional number of copies at a time pass words
between them, in a random direction that keeps both expectations, until one is
whole.  What a chunk of documents takes therefore never changes; one document
per chunk stays fractional, and these residuals are combined up a reduction tree
until one per source is left, which is rounded at random.  So every source ends
within one document of its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.batches import small
from cinelake.operators.enrich import assign_positions
from cinelake.workspace import stored

WORD = r"[^ \t-\r]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, place, documents, source_size, target``, one row per source.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, NULL
    last, weigh ``weights`` in turn and share ``share`` times all sizes.  No
    target exceeds ``most`` times its source's size; what is cut off is shared
    by weight among the others, until none is above its limit.
    """
    totals = stored(sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size")), "source-sizes")
    named = totals.where("source is not null")
    places = assign_positions(named.select("source"), "source").unionByName(
        totals.where("source is null").select("source", F.lit(named.count() + 1).cast("long").alias("position"))
    )
    places = places.withColumnRenamed("source", "_source")
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    weighed = totals.join(places, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", F.col("position").alias("place"), "documents", "source_size", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")
    )
    weighed = stored(weighed, "source-weights")
    limit, level, capped = F.lit(most) * F.col("source_size"), 0.0, -1
    while True:
        full = limit < F.lit(level) * F.col("weight")
        now = weighed.agg(
            F.count(F.when(full, 1)), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.sum("source_size")
        ).first()
        if now[0] == capped or not now[2]:
            break
        capped, level = now[0], (share * now[3] - now[1]) / now[2]
    return weighed.select("source", "place", "documents", "source_size", F.least(limit, F.lit(level) * F.col("weight")).cast("double").alias("target"))


def round_pairs(cells: list[int], sizes: list[int], copies: list[float], chance: list[float]) -> tuple[list[float], list[int]]:
    """Rounds ``copies`` in place, pair by pair inside each run of equal ``cells``.

    Returns them with the positions of the documents left fractional: the last
    open one of each run, in order.
    """
    left, open_at = [], None
    for i, cell in enumerate(cells):
        if open_at is not None and cells[open_at] != cell:
            left.append(open_at)
            open_at = None
        base = math.floor(copies[i])
        y = copies[i] - base
        if not y:
            continue
        if not sizes[i]:
            copies[i] = base + (chance[i] < y)
            continue
        if open_at is None:
            open_at = i
            continue
        j, a, b = open_at, sizes[open_at], sizes[i]
        floor = math.floor(copies[j])
        x = copies[j] - floor
        up, down = min((1 - x) * a, y * b), min(x * a, (1 - y) * b)  # words that j can gain or lose
        if chance[i] * (up + down) < down:
            j_whole, i_whole = (1 - x) * a <= y * b, (1 - x) * a >= y * b
            copies[j], copies[i] = floor + (1 if j_whole else x + up / a), base + (0 if i_whole else y - up / b)
        else:
            j_whole, i_whole = x * a <= (1 - y) * b, x * a >= (1 - y) * b
            copies[j], copies[i] = floor + (0 if j_whole else x - down / a), base + (1 if i_whole else y + down / b)
        whole = [k for k, done in ((j, j_whole), (i, i_whole)) if not done and copies[k] != math.floor(copies[k])]
        open_at = whole[0] if whole else None
    if open_at is not None:
        left.append(open_at)
    return copies, left


def reduce_level(rows: DataFrame) -> DataFrame:
    """One level of the tree: rounds ``_copies`` inside every ``_cell`` and marks
    the row that stays fractional with ``_open``.

    Rows stream through in a fixed random order and only one of them is held
    back at a time, so a cell may have any number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked(table: pa.Table, copies, is_open) -> Iterator[pa.RecordBatch]:
            table = table.set_column(table.schema.get_field_index("_copies"), "_copies", pa.array(copies, pa.float64()))
            return table.set_column(table.schema.get_field_index("_open"), "_open", pa.array(is_open, pa.bool_())).to_batches()

        held = None
        for batch in small(batches, 1024):
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table.cast(held.schema)])
            if not table.num_rows:
                continue
            copies, left = round_pairs(*[table.column(c).to_pylist() for c in ("_cell", "_size", "_copies", "_chance")])
            is_open = np.zeros(table.num_rows, bool)
            is_open[left] = True
            done, held = np.ones(table.num_rows, bool), None
            if left and table.column("_cell")[left[-1]] == table.column("_cell")[-1]:  # its cell may go on
                done[left[-1]] = False
                held = pa.Table.from_batches(marked(table.slice(left[-1], 1), [copies[left[-1]]], [True]))
            yield from marked(table.filter(pa.array(done)), np.array(copies, float)[done], is_open[done])
        if held is not None:
            yield from held.to_batches()

    return rows.repartition("_cell").sortWithinPartitions("_cell", "_chance", "_size").mapInArrow(run, rows.schema)


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", chunk: int = 4096, fan_in: int = 64, carry_text: bool = True, **targets) -> DataFrame:
    """``docs`` with ``size`` (words; 0 for NULL), ``source_size`` and ``target`` of
    its source (:func:`source_targets`) and ``copies``, how often the mix takes it.

    Chance comes from hashes of ``key`` and size, so reruns agree, whatever the
    partitions; rows equal in both are interchangeable.  Without ``carry_text`` the
    text is read once, for the size, and left out of the result.  An empty table gives no rows.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
    if not carry_text:
        sized = stored(sized.drop(text), "document-sizes")
    sources = stored(source_targets(sized.select(F.col(source).alias("source"), "size"), **targets), "source-targets")
    largest = sources.agg(F.max("documents")).first()[0] or 0
    sources = sources.withColumnsRenamed({"source": "_source", "place": "_place", "documents": "_documents"})
    rows = sized.join(sources, F.col(source).eqNullSafe(F.col("_source")))
    chance = lambda level: F.pmod(F.xxhash64(F.col(key), F.col("size"), F.lit(level)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    in_chunk = F.pmod(F.xxhash64(F.lit("chunk"), F.col(key), F.col("size")), F.ceil(F.col("_documents") / chunk))
    rows = rows.withColumns(
        {
            "_cell": F.col("_place") * (1 << 36) + in_chunk,
            "_size": F.col("size"),
            "_copies": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)),
            "_chance": chance(0),
            "_open": F.lit(False),
        }
    ).drop("_source", "_place", "_documents")
    levels, chunks = [], -(-largest // chunk)
    while True:
        rows = stored(reduce_level(rows), "mixing-level")
        levels.append(rows.where(~F.col("_open")))
        rows = rows.where("_open").withColumns({"_open": F.lit(False), "_chance": chance(len(levels))})
        if chunks <= 1:
            break
        chunks = -(-chunks // fan_in)
        place = F.floor(F.col("_cell") / (1 << 36))
        rows = rows.withColumn("_cell", place * (1 << 36) + F.floor(F.pmod("_cell", F.lit(1 << 36)) / fan_in))
    whole = F.floor("_copies")
    levels.append(rows.withColumn("_copies", whole + (F.col("_chance") < F.col("_copies") - whole).cast("int")))
    mixed = levels[0]
    for level in levels[1:]:
        mixed = mixed.unionByName(level)
    return mixed.withColumn("copies", F.col("_copies").cast("int")).drop("_cell", "_size", "_copies", "_chance", "_open")


def taken(mixed: DataFrame) -> DataFrame:
    """The rows of a mix, each as often as it is taken."""
    return mixed.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")


def mixed_rows(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **targets) -> DataFrame:
    """``docs``, each row as often as the mix takes it.

    Only hashes of the rows and their sizes are rounded, and then joined to the rows,
    so no text leaves the JVM.  Rows that are equal in every column are interchangeable.
    """
    ids = ["_row_a", "_row_b"]
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = F.struct(*columns, *[c.isNull() for c in columns])  # a hash passes over NULL
    keyed = docs.withColumns({"_row_a": F.xxhash64(row), "_row_b": F.xxhash64(F.lit(1), row)})
    short = keyed.select(*ids, F.col(source).alias("source"), F.col(key).alias("doc_id"), F.col(text).alias("text"))
    mixed = mix(short, carry_text=False, **targets)
    copies = mixed.groupBy(*ids).agg(F.sum("copies").cast("int").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0")
    copies = stored(copies, "row-copies")
    found = keyed.join(copies.where("_rows = 1"), ids)
    several = copies.where("_rows > 1")
    if not several.isEmpty():
        found = found.unionByName(keyed.join(several, ids).dropDuplicates(ids))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop(*ids, "_copies", "_rows", "_copy")
