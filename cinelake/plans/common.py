"""Helpers shared by the jobs: default parameters taken from the data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_date(df: DataFrame, column: str = "load_date") -> dt.date | None:
    """The greatest value of a date column (one aggregate row reaches the driver)."""
    return df.agg(F.max(column)).first()[0]


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
