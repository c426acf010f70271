"""Readers of the lake: raw tables, delimited text, JSON and Parquet."""

from cinelake.sources.tables import raw_table
from cinelake.sources.files import (
    csv_scan_inferred,
    csv_scan_null_tokens,
    csv_scan_schema,
    csv_scan_text,
    json_scan_inferred,
    json_scan_lines,
    json_scan_permissive,
    json_scan_schema,
    json_scan_schema_reuse,
    parquet_scan,
    snapshot_scan,
)

__all__ = [
    "raw_table",
    "csv_scan_inferred",
    "csv_scan_null_tokens",
    "csv_scan_schema",
    "csv_scan_text",
    "json_scan_inferred",
    "json_scan_lines",
    "json_scan_permissive",
    "json_scan_schema",
    "json_scan_schema_reuse",
    "parquet_scan",
    "snapshot_scan",
]
