"""Incremental jobs: merges are idempotent, ingest is exactly-once across
stops and restarts, and streams give the batch answer whatever the arrival order."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from cinelake.operators.documents import DOCUMENT_ORDER, flat_documents
from cinelake.operators.latest import pick_max
from cinelake.plans import incremental
from cinelake.sinks.versioned import VersionedTable
from cinelake.streaming import jobs
from tests.helpers import normalize


def test_credit_merge_is_idempotent(spark, sf001, tmp_path):
    credits = spark.read.parquet(f"{sf001}/film_credits.parquet")
    path = str(tmp_path / "credits")
    dates = sorted(r[0] for r in credits.select("load_date").distinct().collect())
    for d in dates:
        incremental.upsert_credits(spark, path, credits.where(F.col("load_date") == d))
    stepwise = normalize(VersionedTable(spark, path).read().collect())
    incremental.upsert_credits(spark, path, credits.where(F.col("load_date") == dates[-1]))
    assert normalize(VersionedTable(spark, path).read().collect()) == stepwise
    at_once = incremental.merge_credits(None, credits)
    assert normalize(at_once.collect()) == stepwise
    pdf = pd.read_parquet(f"{sf001}/film_credits.parquet")
    assert at_once.count() == len(pdf[["id", "nomeartista", "personagem"]].drop_duplicates())


def test_document_upsert_order_does_not_matter(spark, sf001, tmp_path):
    docs = flat_documents(spark.read.parquet(f"{sf001}/envelope_files.parquet"))
    dates = sorted(r[0] for r in docs.select("load_date").distinct().collect())
    a, b = str(tmp_path / "asc"), str(tmp_path / "desc")
    for d in dates:
        incremental.upsert_trusted_movies_for_date(spark, a, docs, d)
    for d in reversed(dates):
        incremental.upsert_trusted_movies_for_date(spark, b, docs, d)
    incremental.upsert_trusted_movies_for_date(spark, b, docs, dates[0])
    assert normalize(VersionedTable(spark, a).read().collect()) == normalize(VersionedTable(spark, b).read().collect())


def test_ingest_is_exactly_once_across_growth_and_stops(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/envelope_files.parquet")
    ordered = [r.file_path for r in files.orderBy("modified_at").select("file_path").collect()]
    root = str(tmp_path / "ingest")
    half = files.where(F.col("file_path").isin(ordered[: len(ordered) // 2]))
    assert incremental.ingest_new_files(spark, half, root) == 1
    # A run stopped after recording its files but before committing is redone.
    stopped = f"{root}/run=000002"
    files.where(F.col("file_path") == ordered[-1]).select("file_path").write.parquet(f"{stopped}/files")
    assert incremental.ingest_new_files(spark, files, root) == 2
    assert incremental.ingest_new_files(spark, files, root) == 0
    got = incremental.read_ingested(spark, root)
    assert normalize(got.collect()) == normalize(flat_documents(files).collect())
    assert os.path.exists(f"{root}/run=000002/_COMMITTED")


def _write_arrivals(spark, df, folder, order_col, groups):
    rows = df.orderBy(order_col).collect()
    size = max(1, len(rows) // groups)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_envelope_stream_matches_batch_and_survives_restart(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/envelope_files.parquet")
    src = str(tmp_path / "arrivals")
    # Newest files arrive first, so older versions reach the stream late.
    rows = files.orderBy(F.desc("modified_at")).collect()
    for r in rows[: len(rows) // 2]:
        spark.createDataFrame([r], files.schema).write.mode("append").parquet(src)

    def run():
        source = spark.readStream.schema(jobs.ENVELOPE_FILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        return jobs.run_envelope_stream(spark, source, str(tmp_path / "current"), str(tmp_path / "checkpoint"))

    run()
    for r in rows[len(rows) // 2 :]:
        spark.createDataFrame([r], files.schema).write.mode("append").parquet(src)
    got = run()
    docs = flat_documents(files).where("imdb_id IS NOT NULL")
    want = pick_max(docs, ["imdb_id"], DOCUMENT_ORDER, ["id", "title", "popularity", "vote_average", "vote_count", "load_date"])
    assert normalize(got.collect()) == normalize(want.select(*got.columns).collect())


def test_reply_stream_matches_batch(spark, sf001, tmp_path):
    replies = spark.read.parquet(f"{sf001}/lookup_replies.parquet")
    src = str(tmp_path / "log")
    _write_arrivals(spark, replies, src, "logged_at", 4)
    source = spark.readStream.schema(jobs.REPLY_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    got = jobs.run_reply_stream(spark, source, str(tmp_path / "current"), str(tmp_path / "checkpoint"))
    pdf = replies.toPandas()
    import json

    def obj(b):
        try:
            return isinstance(json.loads(b), dict)
        except (TypeError, ValueError):
            return False

    ok = pdf[(pdf.status == 200) & pdf.body.map(obj)].sort_values(["requested_at", "request_id"])
    best = ok.groupby("imdb_id").tail(1)
    want = []
    for r in best.itertuples():
        d = json.loads(r.body)
        want.append((r.imdb_id, d.get("id"), d.get("vote_count"), d.get("popularity"), r.requested_at.to_pydatetime()))
    assert normalize(got.collect()) == normalize(want)


def test_registered_streams_read_single_file_and_folder_tables(spark, sf0001, tmp_path):
    folder_tables = str(tmp_path / "tables")
    for name in ("envelope_files", "lookup_replies"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder_tables}/{name}.parquet")
    for job in (jobs.stream_envelope_files, jobs.stream_lookup_replies):
        a = job(spark, sf0001, str(tmp_path / f"{job.__name__}-file"))
        b = job(spark, folder_tables, str(tmp_path / f"{job.__name__}-folder"))
        assert a.count() > 0
        assert normalize(a.collect()) == normalize(b.collect())


def test_small_files_of_a_stream_are_read_together(spark, sf0001, tmp_path):
    replies = spark.read.parquet(f"{sf0001}/lookup_replies.parquet")
    replies.repartition(5).write.parquet(f"{tmp_path}/tables/lookup_replies.parquet")
    got = jobs.stream_lookup_replies(spark, str(tmp_path / "tables"), str(tmp_path / "together"))
    assert len(list((tmp_path / "together/current").glob("batch=*"))) == 1

    one_by_one = jobs.table_stream(spark, str(tmp_path / "tables"), "lookup_replies", jobs.REPLY_LOG_SCHEMA, batch_bytes=1)
    want = jobs.run_reply_stream(spark, one_by_one, str(tmp_path / "apart/current"), str(tmp_path / "apart/_checkpoint"))
    assert len(list((tmp_path / "apart/current").glob("batch=*"))) == 5
    assert got.count() > 0 and normalize(got.collect()) == normalize(want.collect())
