"""Projections, renames, null handling, deduplication and limits.

All are lazy ``DataFrame -> DataFrame`` functions; names are matched the way
Spark resolves them (case-insensitively by default).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _resolve(df: DataFrame, name: str) -> str | None:
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def project_alias(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, order and rename columns: ``{old: new}``.  No mapping keeps all."""
    if not mapping:
        return df.selectExpr("*")
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping the others and the order; absent names are ignored."""
    present = {}
    for old, new in mapping.items():
        found = _resolve(df, old)
        if found is not None:
            present[found] = new
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop top-level columns; absent names are ignored."""
    return df.drop(*names)


def filter_isin(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose whole value is one of ``values`` (exact, case-sensitive).
    NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def extract_keys(df: DataFrame, column: str, distinct: bool = False) -> DataFrame:
    """The key column, duplicates included unless ``distinct``."""
    keys = df.select(column)
    return keys.distinct() if distinct else keys


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in any of the top-level columns."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def fill_numeric_zero(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Set NULL and NaN to 0 in top-level numeric columns.  Strings, booleans
    and nested fields are untouched."""
    wanted = {c.lower() for c in subset} if subset is not None else None
    changes = {}
    for field in df.schema.fields:
        if not isinstance(field.dataType, _NUMERIC):
            continue
        if wanted is not None and field.name.lower() not in wanted:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType))
        changes[field.name] = F.coalesce(c, F.lit(0).cast(field.dataType))
    return df.withColumns(changes) if changes else df


def fill_columns_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set NULL to zero in the listed columns, typed like each column: a
    string column gets ``"0"``.  NaN stays NaN."""
    types = dict(df.dtypes)
    changes = {}
    for name in columns:
        found = _resolve(df, name)
        if found is None:
            continue
        changes[found] = F.coalesce(F.col(found), F.lit(0).cast(types[found]))
    return df.withColumns(changes) if changes else df


def fill_columns_text(df: DataFrame, columns: Iterable[str], value: str = "null") -> DataFrame:
    """Set NULL to a text value (by default the four letters ``null``)."""
    present = [c for c in (_resolve(df, n) for n in columns) if c is not None]
    return df.na.fill(value, subset=present) if present else df


def drop_duplicates(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep one copy of each whole row (arrays and structs compared too; NULLs equal)."""
    return df.dropDuplicates(list(subset)) if subset is not None else df.dropDuplicates()


def limit_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """Any ``n`` rows with the full schema."""
    return df.limit(n)
