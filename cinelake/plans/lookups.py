"""Documents from the movie-details service for titles that have none yet."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.functions.json import json_parse
from cinelake.functions.paths import url_template
from cinelake.operators.documents import flat_documents
from cinelake.operators.enrich import assign_batches, pack_envelopes
from cinelake.operators.service import Fetch, answers_kept, recorded_answers, replay
from cinelake.plans.common import latest_date
from cinelake.sinks.published import publish_batches, published_files
from cinelake.sinks.versioned import path_exists, touch
from cinelake.sources import raw_table
from cinelake.workspace import scratch, stored

#: The access key is not part of it; whoever sends the request adds it.
REQUEST = "https://movies.example/3/find/{key}?language={language}&external_source=imdb_id"


def missing_titles(credits: DataFrame, files: DataFrame) -> DataFrame:
    """Title keys of the movie lines that no readable document of ``files`` has."""
    known = flat_documents(files).select(F.col("imdb_id").alias("id")).where("id is not null").distinct()
    return credits.select("id").where("id is not null").distinct().join(known, "id", "left_anti").withColumnRenamed("id", "imdb_id")


def fetch_documents(
    requests: DataFrame, fetch_factory: Callable[[], Fetch], root: str, load_date, language: str = "pt-BR", batch_size: int = 1000, parts: int = 1, **calls
) -> DataFrame:
    """Asks the service for every ``imdb_id`` of ``requests`` and publishes what it finds.

    Further columns of ``requests`` are handed to the service's client, beside the
    ``url``.  Found documents are added whole to the raw folder of ``load_date``, one
    file per ``batch_size`` keys.  Answers are kept until then, so that a stopped run
    goes on where it stopped.  Returns ``imdb_id, attempts, status, found, tmdb_id``.
    """
    spark = requests.sparkSession
    run = next(f"{root}/Lookups/run={n:06d}" for n in count() if not path_exists(spark, f"{root}/Lookups/run={n:06d}/_published"))
    asked = requests.withColumn("url", url_template(REQUEST, "imdb_id", language=language))
    replies = stored(answers_kept(asked, "imdb_id", fetch_factory, run, parts, **calls), "service-replies")
    batched = assign_batches(replies, "imdb_id", batch_size).join(replies.select("imdb_id", "body"), "imdb_id")
    batches = pack_envelopes(batched).where("documents > 0").withColumn("load_date", F.lit(load_date))
    publish_batches(batches, root, [load_date], adds=True)
    touch(spark, f"{run}/_published")
    found = F.col("body").isNotNull()
    return replies.select("imdb_id", "attempts", "status", found.alias("found"), json_parse("body")["id"].cast("int").alias("tmdb_id"))


def fetch_missing_documents(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_date=None, fetch_factory: Callable[[], Fetch] | None = None, **options
) -> DataFrame:
    """Asks for every movie title that has no document in the raw zone, and stores what
    the service returns.

    Documents that earlier runs stored under ``root`` count as present, so a rerun asks
    only for what is still missing.  Without a client for the service
    (``fetch_factory``), the log of earlier calls answers in its place.
    """
    credits = raw_table(spark, tables_dir, "film_credits")
    load_date = load_date or latest_date(credits)
    root = root or scratch(spark, "fetch_missing_documents")
    if load_date is None:
        return spark.createDataFrame([], "imdb_id string, attempts int, status int, found boolean, tmdb_id int")
    files = raw_table(spark, tables_dir, "envelope_files").select("file_path", "content")
    requests = missing_titles(credits, files.unionByName(published_files(spark, root, [load_date])))
    if fetch_factory is None:
        requests = requests.join(recorded_answers(raw_table(spark, tables_dir, "lookup_replies")), "imdb_id", "left")
        fetch_factory, options = replay, {"backoff_seconds": 0.0, **options}
    return fetch_documents(requests, fetch_factory, root, load_date, **options)
