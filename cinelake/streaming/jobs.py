"""Streaming jobs of the lake: current movie documents from arriving raw
JSON files, and the latest fetched document per title key from the service's
reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.json import envelope_documents, is_json_object, json_parse
from cinelake.functions.paths import load_date_from_path
from cinelake.operators.documents import DOCUMENT_ORDER, is_json_path
from cinelake.schemas import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from cinelake.sinks.versioned import is_dir
from cinelake.streaming.latest import read_latest, start_latest_per_key
from cinelake.workspace import scratch

ENVELOPE_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, content string"
REPLY_LOG_SCHEMA = (
    "request_id bigint, imdb_id string, attempt int, status int, body string, "
    "requested_at timestamp_ntz, logged_at timestamp_ntz, run_date date"
)

_DOC_PAYLOAD = ["id", "title", "popularity", "vote_average", "vote_count", "load_date"]
_REPLY_ORDER = ["requested_at", "request_id"]
_REPLY_PAYLOAD = ["tmdb_id", "vote_count", "popularity", "requested_at"]


def envelope_stream_documents(files: DataFrame) -> DataFrame:
    """Documents of a stream of raw JSON files (unreadable files give none)."""
    movies = F.when(is_json_path(), envelope_documents("content"))
    docs = files.select("file_path", load_date_from_path("file_path").alias("load_date"), F.explode(movies).alias("d"))
    return docs.select("file_path", "load_date", *[F.col("d")[f].alias(f) for f in DOCUMENT_FIELDS])


def run_envelope_stream(spark: SparkSession, source: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Process all available files of ``source`` (a streaming frame of raw
    files) and return the current document per title key."""
    query = start_latest_per_key(envelope_stream_documents(source), "imdb_id", DOCUMENT_ORDER, _DOC_PAYLOAD, table_root, checkpoint)
    query.awaitTermination()
    return read_latest(spark, table_root, "imdb_id", DOCUMENT_ORDER, _DOC_PAYLOAD).select(
        "imdb_id", "id", "title", "popularity", "vote_average", "vote_count", "load_date"
    )


def reply_stream_documents(replies: DataFrame) -> DataFrame:
    """Successful replies of a reply-log stream, with the document summary."""
    ok = replies.where((F.col("status") == 200) & is_json_object("body"))
    doc = json_parse("body", DOCUMENT_SCHEMA)
    return ok.select(
        "imdb_id",
        "requested_at",
        "request_id",
        doc["id"].alias("tmdb_id"),
        doc["vote_count"].alias("vote_count"),
        doc["popularity"].alias("popularity"),
    )


def run_reply_stream(spark: SparkSession, source: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Process all available reply-log rows of ``source`` and return the
    latest successful document summary per title key."""
    query = start_latest_per_key(reply_stream_documents(source), "imdb_id", _REPLY_ORDER, _REPLY_PAYLOAD, table_root, checkpoint)
    query.awaitTermination()
    return read_latest(spark, table_root, "imdb_id", _REPLY_ORDER, _REPLY_PAYLOAD).select(
        "imdb_id", "tmdb_id", "vote_count", "popularity", "requested_at"
    )


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """A raw table read as a stream of its Parquet files.

    A batch takes files of about ``batch_bytes`` together and one file at least.
    Every batch visits all partitions of the state, whatever its size, so many
    small files are better read at once than one by one.

    A table stored as a folder is streamed as it grows; a table stored as a
    single file is picked out of its parent folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_envelope_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the raw JSON zone's file table as a stream and keep the current
    document per title key."""
    root = root or scratch(spark, "stream_envelope_files")
    source = table_stream(spark, tables_dir, "envelope_files", ENVELOPE_FILE_SCHEMA)
    return run_envelope_stream(spark, source, f"{root}/current", f"{root}/_checkpoint")


def stream_lookup_replies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the service's reply log as a stream and keep the latest successful
    document summary per title key."""
    root = root or scratch(spark, "stream_lookup_replies")
    source = table_stream(spark, tables_dir, "lookup_replies", REPLY_LOG_SCHEMA)
    return run_reply_stream(spark, source, f"{root}/current", f"{root}/_checkpoint")
