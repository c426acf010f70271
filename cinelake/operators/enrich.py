"""Enrichment: cut title keys into batches, look each key up once and pack
the found documents into one envelope per batch.

Batch numbers follow the keys' text order, not file order, so they do not
depend on how the input is partitioned.  Numbering is distributed: keys are
range-partitioned, numbered inside each range, and each range adds the count
of all ranges before it (a table with one row per range).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.json import is_json_object, json_parse
from cinelake.operators.latest import pick_max
from cinelake.schemas import DOCUMENT_SCHEMA, ENVELOPE_FIELD
from cinelake.workspace import cut_lineage


def batch_count(keys: DataFrame, size: int = 1000) -> DataFrame:
    """Number of batches of ``size`` needed for the keys (0 for no keys)."""
    return keys.select(((F.count(F.lit(1)) + F.lit(size - 1)) / F.lit(size)).cast("bigint").alias("batches"))


def assign_positions(keys: DataFrame, key: str, ranges: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... in ascending ``key`` order) to distinct keys.

    The keys are range-partitioned once and checkpointed, so the ranges are
    fixed for both uses below; each range is numbered locally and shifted by
    the sizes of the ranges before it.
    """
    spark = keys.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    n = ranges or (int(setting) if str(setting).isdigit() else 200)
    ranged = cut_lineage(
        keys.select(key).repartitionByRange(n, key).select(key, F.spark_partition_id().alias("_range"))
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: small by construction, so the running sum needs no shuffle of keys.
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_range").select(
        key, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("bigint").alias("position")
    )


def assign_batches(keys: DataFrame, key: str, size: int = 1000) -> DataFrame:
    """Add ``position`` and ``batch_no`` = (position - 1) div size + 1; only the
    last batch may be short."""
    positioned = assign_positions(keys, key)
    return positioned.withColumn("batch_no", (F.floor((F.col("position") - 1) / size) + 1).cast("int"))


def latest_found_documents(replies: DataFrame) -> DataFrame:
    """Per key, the body of its latest successful reply (status 200 and a JSON
    object), latest by request time, then request id: ``imdb_id, body``."""
    ok = replies.where((F.col("status") == 200) & is_json_object("body"))
    return pick_max(ok, ["imdb_id"], ["requested_at", "request_id"], ["body"])


def lookup_enrich(keys: DataFrame, key: str, documents: DataFrame) -> DataFrame:
    """Table-backed lookup: left-join each key to its document (``body``);
    ``found`` tells hits from misses and ``tmdb_id`` is the document's id."""
    docs = documents.select(F.col("imdb_id").alias(key), "body")
    joined = keys.join(docs, key, "left")
    return joined.withColumn("found", F.col("body").isNotNull()).withColumn(
        "tmdb_id", json_parse("body", DOCUMENT_SCHEMA)["id"]
    )


def pack_envelopes(batched: DataFrame, batch: str = "batch_no", order: str = "position", body: str = "body") -> DataFrame:
    """One envelope per batch: ``batch_no, documents, text``.

    ``text`` is ``{"movies": [...]}`` with the found documents whole, in
    position order; a batch with no hits gets an empty array.  A batch holds
    at most the batch size of keys, so gathering it is bounded.
    """
    gathered = batched.groupBy(batch).agg(F.collect_list(F.struct(F.col(order).alias("p"), F.col(body).alias("b"))).alias("_items"))
    ordered = F.transform(F.filter(F.array_sort("_items"), lambda x: x["b"].isNotNull()), lambda x: x["b"])
    return gathered.select(
        F.col(batch).alias("batch_no"),
        F.size(ordered).alias("documents"),
        F.concat(F.lit('{"' + ENVELOPE_FIELD + '": ['), F.array_join(ordered, ", "), F.lit("]}")).alias("text"),
    )


Fetch = Callable[[str], tuple[int, str | None]]


def lookup_service(
    keys: DataFrame,
    key: str,
    fetch_factory: Callable[[], Fetch],
    retries: int = 3,
    backoff_seconds: float = 1.0,
    transient: tuple[int, ...] = (429, 500, 502, 503, 504),
) -> DataFrame:
    """Look each key up with a service call made on the executors.

    ``fetch_factory`` runs once per task and returns ``fetch(key) -> (status,
    body)`` (it reads its own credentials and sets its timeout there, so no
    secret travels in a column).  Transient statuses are retried with
    exponential backoff.  Concurrency is the number of partitions of ``keys``.
    Spark may rerun tasks, so callers should write the replies once and read
    them back rather than evaluating this frame twice.
    Returns ``key, status, attempts, body``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_factory()
        for pdf in batches:
            statuses, attempts, bodies = [], [], []
            for k in pdf[key]:
                tries = 0
                while True:
                    tries += 1
                    try:
                        status, body = fetch(k)
                    except Exception:  # a network error counts as a transient failure
                        status, body = 503, None
                    if status not in transient or tries > retries:
                        break
                    time.sleep(backoff_seconds * (2 ** (tries - 1)))
                statuses.append(status)
                attempts.append(tries)
                bodies.append(body)
            yield pd.DataFrame({key: pdf[key], "status": statuses, "attempts": attempts, "body": bodies})

    return keys.select(key).mapInPandas(run, f"{key} string, status int, attempts int, body string")


def dated_batches(documents: DataFrame, size: int) -> DataFrame:
    """``load_date, imdb_id, body`` with their ``place`` in a file and the file's ``batch_no``.

    Keys are numbered in text order within each load date, ``size`` per file.
    """
    keys = documents.select(F.struct("load_date", "imdb_id").alias("key"))
    placed = assign_positions(keys, "key").select("key.*", "position")
    first = placed.groupBy("load_date").agg(F.min("position").alias("first"))
    within = F.col("position") - F.col("first")
    numbered = placed.join(first, "load_date").select(
        "load_date", "imdb_id", (F.floor(within / size) + 1).cast("int").alias("batch_no"), (within % size).cast("int").alias("place")
    )
    return numbered.join(documents, ["load_date", "imdb_id"])


def pack_dated(batched: DataFrame) -> DataFrame:
    """``load_date, batch_no, text`` of the batches of :func:`dated_batches`."""
    packed = pack_envelopes(batched.withColumn("batch", F.struct("load_date", "batch_no")), "batch", "place")
    return packed.select("batch_no.*", "text")
