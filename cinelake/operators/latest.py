"""Pick one row per key by an ordering, the lake's way of choosing the current
version of a title, credit or document.

The pick is an aggregate (``min`` of a struct led by the ordering), not a
window: Spark combines rows map-side before the shuffle, so a key holding a
large share of all rows reaches the reducer as one row per map task instead
of all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.schemas import CREDIT_FIELDS, SERIES_FIELDS

ASC = "asc"
DESC = "desc"


def _ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 of a local timestamp, from its calendar
    fields, so the value does not depend on the session time zone."""
    day = F.unix_date(F.to_date(c)).cast("bigint")
    clock = F.hour(c) * 3600 + F.minute(c) * 60
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return day * 86_400_000_000 + clock.cast("bigint") * 1_000_000 + seconds


def _descending(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return -F.unix_date(c)
    if dtype == "timestamp_ntz":
        return -_ntz_micros(c)
    if dtype == "timestamp":
        return -F.unix_micros(c)
    if dtype == "boolean":
        return -c.cast("int")
    return -c


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    ``order`` lists ``(column, "asc" | "desc")``.  NULL sorts first ascending
    and last descending.  Descending columns must be numeric, date, timestamp
    or boolean.  Returns ``keys`` plus ``payload`` (default: every other
    column) of the chosen row.
    """
    types = dict(df.dtypes)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    ordering, held = [], {}  # an ascending column is held as it is and not twice
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        if direction == DESC:
            ordering.append(c.isNull().alias(f"_n{i}"))
            c = _descending(c, types[name])
        else:
            held[name] = f"_o{i}"
        ordering.append(c.alias(f"_o{i}"))
    record = F.struct(*ordering, *[F.col(c).alias(c) for c in payload if c not in held])
    picked = df.groupBy(*keys).agg(F.min(record).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[held.get(c, c)].alias(c) for c in payload])


def pick_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by the ``order`` columns, all
    descending with NULL last.  Works for any orderable type (text included)."""
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    record = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.max(record).alias("_pick"))
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in payload])


def line_order(credits: DataFrame) -> list[tuple[str, str]]:
    """Which of a title's lines of one landing describes it: the latest write, then
    the smallest artist name, character and other CSV fields (NULL first)."""
    names = ["nomeartista", "personagem"]
    names += [f for f in SERIES_FIELDS if f in credits.columns and f not in ("id", *names)]
    return [("landed_at", DESC), *[(name, ASC) for name in names]]


def current_lines(
    credits: DataFrame,
    complete_only: bool = False,
    key: str = "id",
    payload: Sequence[str] | None = None,
    fields: Sequence[str] = CREDIT_FIELDS,
) -> DataFrame:
    """The current line of each title: of its latest landing, the first by
    :func:`line_order`.

    With ``complete_only`` only lines with no NULL among the CSV ``fields``
    compete (the trusted table drops the others).
    """
    if complete_only:
        credits = credits.na.drop(how="any", subset=list(fields))
    payload = list(payload) if payload is not None else [c for c in credits.columns if c != key]
    return pick_one(credits, [key], [("load_date", DESC), *line_order(credits)], payload)


def current_lines_per_load(credits: DataFrame, payload: Sequence[str] | None = None) -> DataFrame:
    """The line of each title on each load date, the first by :func:`line_order`."""
    payload = list(payload) if payload is not None else [c for c in credits.columns if c not in ("id", "load_date")]
    return pick_one(credits, ["id", "load_date"], line_order(credits), payload)
