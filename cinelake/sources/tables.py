"""The raw tables as they arrive: one Parquet dataset per table in a folder.

``film_credits`` and ``series_credits`` hold the landed credit lines (every
CSV field as text, plus ``load_date`` and ``landed_at``), ``lookup_replies``
the log of calls to the movie-details service, and ``envelope_files`` the
files of the raw JSON zone (path, write time and whole text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("film_credits", "series_credits", "lookup_replies", "envelope_files")


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
