"""Shards along a Hilbert curve through the documents' metadata.

Source, language and size are cut into bins of about equal weight.  A Hilbert
curve visits the cells of that grid so that neighbours on the curve are
neighbours in every dimension.  Documents sorted along it and cut into runs
give shards, and files inside them, that each cover a small range of all three,
so a reader that filters on any of them skips most files.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.workspace import stored

LOW_33 = (1 << 33) - 1


@lru_cache
def hilbert_places(bits: int, dimensions: int) -> tuple[int, ...]:
    """Place on the curve of every cell of a grid with ``2 ** bits`` bins per
    dimension.  The first dimension is the highest digit of the cell's number."""

    def place(cell: int) -> int:
        axes = [cell >> bits * (dimensions - 1 - d) & (1 << bits) - 1 for d in range(dimensions)]
        # From the coarsest bit on, reflect and swap the axes below it into the sub-cube's own frame.
        for bit in range(bits - 1, 0, -1):
            below = (1 << bit) - 1
            for d in range(dimensions):
                if axes[d] >> bit & 1:
                    axes[0] ^= below
                else:
                    swap = (axes[0] ^ axes[d]) & below
                    axes[0] ^= swap
                    axes[d] ^= swap
        # The curve runs through a cube's corners in Gray code order.
        index, parity = 0, 0
        for bit in range(bits - 1, -1, -1):
            for d in range(dimensions):
                parity ^= axes[d] >> bit & 1
                index = index << 1 | parity
        return index

    return tuple(place(cell) for cell in range(1 << bits * dimensions))


def curve_index(docs: DataFrame, dimensions: list[Column], bits: int = 4) -> Column:
    """Place of a row on the curve through ``dimensions`` (numbers).

    The cuts between bins are approximate quantiles over all rows: a fixed, small
    number of values, whatever the table's size.  A value that holds several cuts
    moves the next one up by as many bins, so few values spread over all bins too.
    """
    bins = 1 << bits
    at = [i / bins for i in range(1, bins)]
    cuts = docs.agg(*[F.percentile_approx(d, at, 1000) for d in dimensions]).first()
    cell = F.lit(0)
    for dimension, values in zip(dimensions, cuts):
        place = sum(((dimension > F.lit(v)).cast("int") for v in values or []), F.lit(0))
        cell = cell * bins + place
    places = F.expr(f"array({','.join(map(str, hilbert_places(bits, len(dimensions))))})")
    return F.get(places, cell)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_rank`` (0, 1, ... in ``order``), without bringing the rows together.

    The sorted rows are written with their range and place in it; each range is
    then shifted by the sizes of the ranges before, a table of one row per range.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged, "ranged-documents")
    part = F.shiftright("_at", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")), "range-offsets")
    return ranged.withColumn("_part", part).join(offsets, "_part").withColumn("_rank", F.col("_offset") + F.col("_at").bitwiseAND(LOW_33)).drop("_part", "_at", "_offset")


def with_number(docs: DataFrame, column: str, number: str) -> DataFrame:
    """Add ``number``: the place of a row's ``column`` among its distinct values in
    order, from 0, NULL first.  The values' table is written, so that Spark knows
    its size and broadcasts it only if it is small."""
    values = numbered(docs.select(F.col(column).alias("_value")).distinct(), ["_value"])
    values = stored(values.withColumnRenamed("_rank", number), "distinct-values")
    return docs.join(values, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")


def shard(docs: DataFrame, shards: int = 8, text: str = "text", lang: str = "lang", source: str = "source", key: str = "doc_id", carry_text: bool = True) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard``
    (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in the shard).

    Shards are runs of equal length along the curve: their row counts differ by
    one at most.  Equal texts of one source and language are neighbours.  NULL
    counts as the smallest source or language, and as a text without bytes; an
    empty table gives no rows.
    """
    docs = docs.drop("size", "text_crc32", "shard", "slot").withColumns(
        {
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
            "text_crc32": F.coalesce(F.crc32(F.encode(text, "UTF-8")), F.lit(0)).cast("long"),
        }
    )
    docs = stored(docs if carry_text else docs.drop(text), "document-metadata")
    total = docs.count()
    # The cuts between bins are taken over all rows, which weights each value by its rows.
    docs = with_number(with_number(docs, source, "_source"), lang, "_lang")
    place = curve_index(docs, [F.col(c).cast("double") for c in ("_source", "_lang", "size")])
    # The row number spreads rows that are equal in everything else over ranges.
    rows = docs.withColumns({"_place": place, "_row": F.monotonically_increasing_id()})
    ranked = numbered(rows, ["_place", source, lang, "size", "text_crc32", key, "_row"]).drop("_place", "_row", "_source", "_lang")
    number = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", number.cast("int")).withColumn("slot", F.col("_rank") - first).drop("_rank")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder per shard, its files in slot order, so that each file
    covers a short piece of the curve."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)
