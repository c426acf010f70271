"""Calls to a service that may fail, until each key has a final answer.

The calls run on the executors.  What they return is written in parts, each as soon
as it is complete, so a job that is stopped and started again does not repeat them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sinks.versioned import is_committed
from cinelake.workspace import stored

#: Takes a request (a row of the requests, by column name) and the number of the call.
Fetch = Callable[[dict[str, Any], int], tuple[int, str | None]]


def is_final(status: int, body: str | None) -> bool:
    """Whether asking again is pointless: the document came, or the service refused for good."""
    if status == 200:
        return is_object(body)
    return status != 429 and not 500 <= status <= 599


def is_object(text: str | None) -> bool:
    """Whether ``text`` is exactly one JSON object."""

    def refuse(_: str) -> None:
        raise ValueError("not JSON")  # NaN and Infinity

    try:
        return isinstance(json.loads(text or "", parse_constant=refuse), dict)
    except (ValueError, RecursionError):
        return False


def answers(requests: DataFrame, key: str, fetch_factory: Callable[[], Fetch], most_calls: int = 5, backoff_seconds: float = 1.0) -> DataFrame:
    """``key, attempts, status, body``: the last answer to each request.

    ``fetch_factory`` runs once per task.  It reads the service's access key there and
    sets its timeout, so the access key stands in no column and no plan.  A failure to
    connect counts as status 503.  ``body`` is NULL unless the document was found.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_factory()
        for batch in batches:
            found = []
            for request in batch.to_dict("records"):
                for call in range(1, most_calls + 1):
                    try:
                        status, body = fetch(request, call)
                    except OSError:
                        status, body = 503, None
                    if is_final(status, body):
                        break
                    if call < most_calls and backoff_seconds:
                        time.sleep(backoff_seconds * 2 ** (call - 1))
                found.append((request[key], call, status, body if status == 200 and is_object(body) else None))
            yield pd.DataFrame(found, columns=[key, "attempts", "status", "body"])

    return requests.mapInPandas(run, f"{key} string, attempts int, status int, body string")


def answers_kept(requests: DataFrame, key: str, fetch_factory: Callable[[], Fetch], ledger: str, parts: int = 1, **calls) -> DataFrame:
    """Like :func:`answers`, with a ledger of the answers in the folder ``ledger``.

    Keys are dealt into ``parts`` by a hash.  A part that is complete in the ledger is
    read from there and not asked again, unless it lacks keys that are new.
    """
    spark, found = requests.sparkSession, []
    schema = f"{key} string, attempts int, status int, body string"
    requests = stored(requests, "service-requests")
    for part in range(parts):
        path = f"{ledger}/parts={parts}/part={part}"
        asked = requests.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part)
        turn = 0
        while is_committed(spark, f"{path}/turn={turn}"):
            found.append(f"{path}/turn={turn}")
            asked = asked.join(spark.read.schema(schema).parquet(found[-1]), key, "left_anti")
            turn += 1
        if turn == 0 or not asked.isEmpty():
            found.append(f"{path}/turn={turn}")
            answers(asked, key, fetch_factory, **calls).write.mode("overwrite").parquet(found[-1])
    return spark.read.schema(schema).parquet(*found).join(requests.select(key), key, "left_semi")


def recorded_answers(replies: DataFrame, most_calls: int = 5) -> DataFrame:
    """``imdb_id, answers``: what a key's first calls were answered in a log of calls.

    Rows of one ``request_id`` are copies of one call.
    """
    calls = replies.dropDuplicates(["request_id"])
    turn = F.row_number().over(Window.partitionBy("imdb_id").orderBy("requested_at", "request_id"))
    first = calls.withColumn("turn", turn).where(F.col("turn") <= most_calls)
    listed = first.groupBy("imdb_id").agg(F.array_sort(F.collect_list(F.struct("turn", "status", "body"))).alias("answers"))
    return listed.select("imdb_id", F.to_json("answers").alias("answers"))


def replay() -> Fetch:
    """A stand-in for the service: answers the n-th call of a request with the n-th entry
    of its ``answers``, then repeats the last one.  Requests without answers get 404."""

    def fetch(request: dict[str, Any], call: int) -> tuple[int, str | None]:
        known = json.loads(request["answers"]) if isinstance(request["answers"], str) else []
        if not known:
            return 404, None
        answer = known[min(call, len(known)) - 1]
        return answer["status"], answer.get("body")

    return fetch
