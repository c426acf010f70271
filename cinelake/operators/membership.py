"""Filters for rows whose key may be in another table, without moving the rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap of ``bitmap_construct_agg``.
BITMAP = 32_768


def possible_members(rows: DataFrame, members: DataFrame, keys: list[str], name: str = "possible", most_bits: int = 1 << 27) -> DataFrame:
    """``rows`` with a column ``name`` that is true if their ``keys`` may stand in ``members``.

    It is true for all that do and for about one in sixteen of the others.  The keys of
    ``members`` become a bitmap that is sent to all tasks; it never exceeds ``most_bits``
    (16 MB), so with very many members more rows are marked, and none is missed.  Read
    ``members`` from a written table: it is counted first.
    """
    bitmaps = -(-min(most_bits, 16 * members.count()) // BITMAP)
    if not bitmaps:
        return rows.withColumn(name, F.lit(False))
    place = F.pmod(F.xxhash64(*keys), F.lit(bitmaps * BITMAP)) + 1
    bucket, bits, at = (f"_{x}_{uuid.uuid4().hex}" for x in ("bucket", "bits", "at"))
    maps = members.select(place.alias(at)).groupBy(F.bitmap_bucket_number(at).alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias(bits))
    bit = F.bitmap_bit_position(F.col(at))
    byte = F.conv(F.hex(F.substring(F.col(bits), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)).cast("int") % 2 == 1, F.lit(False))
    marked = rows.withColumn(at, place).join(F.broadcast(maps), F.bitmap_bucket_number(F.col(at)) == F.col(bucket), "left")
    return marked.withColumn(name, found).drop(bucket, bits, at)
