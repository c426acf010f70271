"""Jobs over the lake's files: fetching what is missing, finished runs and the rebuild.

They are compared with plain Python over the same rows.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from cinelake import layout
from cinelake.operators import service
from cinelake.plans import lookups, rebuild
from cinelake.schemas import CREDIT_FIELDS, SERIES_FIELDS
from cinelake.sinks import published_files
from cinelake.sinks.published import finish_run, json_envelope_sink, publish_batches


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def one_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def documents(files):
    """Path and document of every element of a readable file's array."""
    for row in files:
        envelope = one_object(row.content) if row.file_path.endswith(".json") else None
        for doc in (envelope or {}).get("movies") or []:
            yield row.file_path, doc


def plain_fetch(spark, folder, most=5):
    known = {d.get("imdb_id") for _, d in documents(table(spark, folder, "envelope_files"))}
    calls = defaultdict(dict)
    for r in table(spark, folder, "lookup_replies"):
        calls[r.imdb_id][r.requested_at, r.request_id] = (r.status, r.body)
    for key in {r.id for r in table(spark, folder, "film_credits")} - known:
        answers = [calls[key][k] for k in sorted(calls[key])] or [(404, None)]
        for n in range(1, most + 1):
            status, body = answers[min(n, len(answers)) - 1]
            doc = one_object(body) if status == 200 else None
            if doc is not None or status not in (200, 429) and not 500 <= status <= 599:
                break
        yield key, n, status, doc is not None, (doc or {}).get("id")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_missing_documents_are_asked_for_until_the_answer_is_final(spark, data_dir, tmp_path, name):
    folder, root = str(data_dir / name), str(tmp_path)
    want = Counter(plain_fetch(spark, folder))
    got = [tuple(r) for r in lookups.fetch_missing_documents(spark, folder, root=root, batch_size=20, parts=2).collect()]
    assert Counter(got) == want and want
    day = spark.read.parquet(f"{folder}/film_credits.parquet").agg({"load_date": "max"}).first()[0]
    stored = [d["imdb_id"] for _, d in documents(published_files(spark, root, [day]).collect()) if d.get("imdb_id")]
    found = {k[0] for k in want if k[3]}
    assert set(stored) <= found and len(stored) == len(set(stored))
    again = {r.imdb_id for r in lookups.fetch_missing_documents(spark, folder, root=root).collect()}
    assert again == {k[0] for k in want} - set(stored)


def test_a_stopped_run_keeps_its_answers(spark, tmp_path):
    asked = spark.sparkContext.accumulator(0)
    keys = spark.createDataFrame([(f"tt{i}",) for i in range(9)], "imdb_id string")

    def client():
        def fetch(request, call):
            asked.add(1)
            if call < 3:
                raise ConnectionError("made up for the test")
            return 200, json.dumps({"id": int(request["imdb_id"][2:]), "title": "É"}, ensure_ascii=False)

        return fetch

    for _ in range(2):
        kept = service.answers_kept(keys, "imdb_id", client, str(tmp_path), parts=3, backoff_seconds=0)
        assert {(r.imdb_id, r.attempts, r.status) for r in kept.collect()} == {(f"tt{i}", 3, 200) for i in range(9)}
    assert asked.value == 27
    more = keys.union(spark.createDataFrame([("tt99",)], "imdb_id string"))
    assert service.answers_kept(more, "imdb_id", client, str(tmp_path), parts=3, backoff_seconds=0).count() == 10
    assert asked.value == 30


def test_readers_see_the_last_finished_run(spark, tmp_path):
    root, days = str(tmp_path), ["2026-01-05", "2026-01-12"]
    batches = lambda text, n, day=days[0]: spark.range(1, n + 1).selectExpr(f"DATE'{day}' AS load_date", "id AS batch_no", f"CONCAT('{text}', id) AS text")
    seen = lambda: sorted(r.content for r in published_files(spark, root, days).collect())
    assert seen() == []
    publish_batches(batches("other day ", 1, days[1]), root, [days[1]])
    publish_batches(batches("long ", 3), root, [days[0]])
    publish_batches(batches("short ", 1), root, [days[0]])
    assert seen() == ["other day 1", "short 1"]
    json_envelope_sink(batches("stopped ", 2), root, "stopped").count()
    assert seen() == ["other day 1", "short 1"]
    publish_batches(batches("added ", 1), root, [days[0]], adds=True)
    assert seen() == ["added 1", "other day 1", "short 1"]
    publish_batches(batches("none ", 0), root, [days[0]])
    assert seen() == ["other day 1"]
    finish_run(spark, layout.raw_json_dir(root, days[0]), "stopped")
    assert seen() == ["other day 1", "stopped 1", "stopped 2"]


def plain_counts(spark, folder):
    for dataset, name, fields in (("movies_csv", "film_credits", CREDIT_FIELDS), ("series_csv", "series_credits", SERIES_FIELDS)):
        rows, kept = Counter(), Counter()
        for r in table(spark, folder, name):
            rows[r.load_date] += 1
            kept[r.load_date] += all(r[f] is not None for f in fields)
        yield from ((dataset, str(day), n, kept[day]) for day, n in rows.items())
    files = table(spark, folder, "envelope_files")
    rows = Counter("-".join(r.file_path.split("/")[4:7]) for r in files)
    kept = Counter("-".join(path.split("/")[4:7]) for path, _ in documents(files))
    yield from (("movies_json", day, n, kept[day]) for day, n in rows.items())
    titles = {r.id for r in table(spark, folder, "film_credits") if all(r[f] is not None for f in CREDIT_FIELDS)}
    yield "processed", "None", len(titles), len(titles & {d.get("imdb_id") for _, d in documents(files)})


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_everything_landed_is_accounted_for(spark, data_dir, tmp_path, name):
    folder, root = str(data_dir / name), str(tmp_path)
    got = [(r.dataset, str(r.load_date), r.rows_in, r.rows_out) for r in rebuild.rebuild_lake_from_raw(spark, folder, root=root).collect()]
    assert sorted(got) == sorted(plain_counts(spark, folder))
    wide = spark.read.parquet(layout.processed_wide(root))
    assert len(wide.columns) == 13 and wide.count() == wide.select("idImdb").distinct().count() == got[-1][3]
    extra = Path(root, "Raw/Local/JSON/Movies/2026/01/05/new")
    extra.mkdir()
    (extra / "cut.json").write_text('{"movies": [{"id": 1}', encoding="utf-8")
    again = [(r.dataset, str(r.load_date), r.rows_in, r.rows_out) for r in rebuild.rebuild_lake(spark, root).collect()]
    plus = [(*r[:2], r[2] + (r[:2] == ("movies_json", "2026-01-05")), r[3]) for r in got]
    assert sorted(again) == sorted(plus)
