"""Incremental maintenance of trusted tables: merging credit landings,
upserting movie documents by title key and ingesting only new raw files.

Without a table format, merges write a new numbered version of a Parquet
table (see :mod:`cinelake.sinks.versioned`), and incremental ingest appends
one committed run folder per call.  A run or version becomes visible only
after its last write, so a stopped job never leaves half a change behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import layout
from cinelake.operators.documents import DOCUMENT_ORDER, flat_documents, parse_envelopes
from cinelake.operators.latest import ASC, DESC, pick_max, pick_one
from cinelake.schemas import CREDIT_FIELDS, DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from cinelake.sinks.versioned import VersionedTable, list_dirs, path_exists, touch
from cinelake.sources import raw_table
from cinelake.workspace import scratch, stored

# -- current credits ------------------------------------------------------------

CREDIT_KEY = ["id", "nomeartista", "personagem"]
_CREDIT_REST = [c for c in CREDIT_FIELDS if c not in CREDIT_KEY]
# Later landing wins, then later write; identical remaining fields collapse.
CREDIT_ORDER = [("load_date", DESC), ("landed_at", DESC)] + [(c, ASC) for c in _CREDIT_REST]


def merge_credits(current: DataFrame | None, landing: DataFrame) -> DataFrame:
    """One row per credit (id, artist, character; NULL equal to NULL) over the
    current table and a landing: the latest landing's line wins."""
    rows = landing.select(*CREDIT_FIELDS, "load_date", "landed_at")
    if current is not None:
        rows = current.select(*CREDIT_FIELDS, "load_date", "landed_at").unionByName(rows)
    merged = pick_one(rows, CREDIT_KEY, CREDIT_ORDER, _CREDIT_REST + ["load_date", "landed_at"])
    return merged.select(*CREDIT_FIELDS, "load_date", "landed_at")


def upsert_credits(spark: SparkSession, table_path: str, landing: DataFrame) -> int:
    """Merge a landing into the current-credits table; returns the new version.
    Reapplying a landing gives the same rows."""
    table = VersionedTable(spark, table_path)
    return table.commit(merge_credits(table.read(), landing))


def merge_credit_snapshots(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge every movie landing into the current-credits table and return it."""
    root = root or scratch(spark, "merge_credit_snapshots")
    path = layout.trusted_current_credits(root)
    upsert_credits(spark, path, raw_table(spark, tables_dir, "film_credits"))
    return VersionedTable(spark, path).read().select(*CREDIT_FIELDS, "load_date")


# -- current movie documents ---------------------------------------------------------

_DOC_COLUMNS = DOCUMENT_FIELDS + ["load_date", "file_path"]


def merge_documents(current: DataFrame | None, docs: DataFrame) -> DataFrame:
    """One row per title key over the table and new documents: latest load
    date, then most votes, most popular (NULL last), greatest file path."""
    rows = docs.where(F.col("imdb_id").isNotNull()).select(*_DOC_COLUMNS)
    if current is not None:
        rows = current.select(*_DOC_COLUMNS).unionByName(rows)
    merged = pick_max(rows, ["imdb_id"], DOCUMENT_ORDER, [c for c in _DOC_COLUMNS if c != "imdb_id"])
    return merged.select(*_DOC_COLUMNS)


def upsert_trusted_movies_for_date(spark: SparkSession, table_path: str, docs: DataFrame, load_date) -> int:
    """Merge one load date's documents into the trusted movie table."""
    table = VersionedTable(spark, table_path)
    day = docs.where(F.col("load_date") == F.lit(load_date))
    return table.commit(merge_documents(table.read(), day))


def upsert_trusted_movies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge each load date's documents, in ascending date order, into the
    trusted movie table keyed by title key, and return the final table."""
    files = raw_table(spark, tables_dir, "envelope_files")
    docs = flat_documents(files)
    root = root or scratch(spark, "upsert_trusted_movies")
    path = layout.trusted_current_movies(root)
    # One row per load date of the raw JSON zone: a short list.
    dates = [r[0] for r in parse_envelopes(files).where(F.col("movies").isNotNull()).select("load_date").distinct().orderBy("load_date").collect()]
    for d in dates:
        upsert_trusted_movies_for_date(spark, path, docs, d)
    table = VersionedTable(spark, path).read()
    if table is None:
        return spark.createDataFrame([], T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("load_date", T.DateType())]))
    return table.select(*DOCUMENT_FIELDS, "load_date")


# -- incremental ingest of raw files -----------------------------------------------------

_INGEST_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("load_date", T.DateType())] + DOCUMENT_SCHEMA.fields
)

#: Paths of the files that a run took; readers of the table pass over the underscore.
_TAKEN = "_taken/files"


def _committed_runs(spark: SparkSession, table_root: str) -> list[str]:
    runs = []
    for name in list_dirs(spark, table_root):
        folder = f"{table_root}/{name}"
        if name.startswith("run=") and path_exists(spark, f"{folder}/_COMMITTED"):
            runs.append(folder)
    return runs


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The documents appended by all committed runs."""
    runs = _committed_runs(spark, table_root)
    if not runs:
        return spark.createDataFrame([], _INGEST_SCHEMA)
    return spark.read.schema(_INGEST_SCHEMA).parquet(*runs)


def ingest_new_files(spark: SparkSession, files: DataFrame, table_root: str) -> int:
    """Append the documents of raw files not taken by an earlier committed run.

    A run fixes the paths it takes, then writes their documents, the paths and a
    commit marker.  Runs without the marker count as not done and their number is
    reused, so a stopped run is redone whole and no file is lost or repeated.
    Only documents are visible to Spark's Parquet reader, so others can read
    ``table_root`` as one table; it has the number of the run as ``run``.
    Unreadable files are recorded as taken and add no rows.  Returns the
    number of the run written, or 0 when there was nothing new.
    """
    runs = _committed_runs(spark, table_root)
    taken = None
    if runs:
        taken = spark.read.parquet(*[f"{r}/{_TAKEN}" for r in runs]).select("file_path")
    new = files.select("file_path") if taken is None else files.select("file_path").join(taken, "file_path", "left_anti")
    if new.isEmpty():
        return 0
    numbers = [int(r.rsplit("=", 1)[1]) for r in runs]
    n = (max(numbers) if numbers else 0) + 1
    folder = f"{table_root}/run={n:06d}"
    recorded = stored(new, "new-files")
    flat_documents(files.join(recorded, "file_path", "left_semi")).write.mode("overwrite").parquet(folder)
    recorded.write.parquet(f"{folder}/{_TAKEN}")
    touch(spark, f"{folder}/_COMMITTED")
    return n


def incremental_envelope_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the raw JSON zone's new files into the trusted movie table (a
    second run right after finds nothing new) and return the table."""
    root = root or scratch(spark, "incremental_envelope_ingest")
    table_root = layout.trusted_json(root)
    files = raw_table(spark, tables_dir, "envelope_files")
    ingest_new_files(spark, files, table_root)
    ingest_new_files(spark, files, table_root)
    return read_ingested(spark, table_root)


