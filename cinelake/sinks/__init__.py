"""Writers of the lake: landed CSV, JSON envelopes and Parquet tables."""

from cinelake.sinks.files import (
    parquet_sink_coalesce,
    parquet_sink_overwrite,
    parquet_sink_repartition,
    parquet_sink_strict,
    raw_csv_sink,
)
from cinelake.sinks.published import json_envelope_sink, publish_batches, published_files

__all__ = [
    "json_envelope_sink",
    "publish_batches",
    "published_files",
    "parquet_sink_coalesce",
    "parquet_sink_overwrite",
    "parquet_sink_repartition",
    "parquet_sink_strict",
    "raw_csv_sink",
]
