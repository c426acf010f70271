"""Movie documents out of the raw JSON zone.

A readable envelope file is one whose path ends in ``.json`` and whose text
is one JSON object with a ``movies`` array.  Its documents are the array's
elements and its load date is the ``YYYY/MM/DD`` folder of its path.  An
envelope holds at most a bounded batch of documents, so one file is one row
and exploding it is a narrow, per-row operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.json import envelope_documents
from cinelake.functions.paths import load_date_from_path
from cinelake.operators.latest import pick_max
from cinelake.schemas import DOCUMENT_FIELDS, DOCUMENT_SCHEMA


def is_json_path(path: str = "file_path") -> Column:
    return F.col(path).endswith(".json")


def parse_envelopes(files: DataFrame, element: T.DataType = DOCUMENT_SCHEMA) -> DataFrame:
    """Add ``load_date`` and ``movies`` (NULL unless the file is readable)."""
    movies = F.when(is_json_path(), envelope_documents("content", element))
    return files.select("file_path", load_date_from_path("file_path").alias("load_date"), movies.alias("movies"))


def envelope_docs(files: DataFrame, element: T.DataType = DOCUMENT_SCHEMA) -> DataFrame:
    """One row per document of every readable file: ``file_path, load_date,
    doc``.  Unreadable, empty and non-JSON files give no rows."""
    parsed = parse_envelopes(files, element)
    return parsed.select("file_path", "load_date", F.explode("movies").alias("doc"))


def flat_documents(files: DataFrame) -> DataFrame:
    """Documents flattened to ``file_path, load_date`` and the declared fields."""
    return envelope_docs(files).select("file_path", "load_date", *[F.col("doc")[f].alias(f) for f in DOCUMENT_FIELDS])


# Which of several versions of a title's document is current: the latest load
# date, then the most votes, then the most popular (NULL last), then the
# greatest file path.
DOCUMENT_ORDER = ["load_date", "vote_count", "popularity", "file_path"]


def chosen_documents(files: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The current document of each non-NULL ``imdb_id``."""
    docs = flat_documents(files).where(F.col("imdb_id").isNotNull())
    payload = payload if payload is not None else ["file_path", "load_date"] + [f for f in DOCUMENT_FIELDS if f != "imdb_id"]
    return pick_max(docs, ["imdb_id"], DOCUMENT_ORDER, payload)
