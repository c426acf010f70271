"""Raw-to-trusted jobs: landing round trips, conversions, enrichment batches
and the daily chain, on the test tables and on rows the tests build."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from urllib.parse import unquote, urlparse

import pandas as pd
import pytest

from cinelake import layout
from cinelake.plans import trusted
from cinelake.schemas import CREDIT_FIELDS, SERIES_FIELDS
from cinelake.sinks import parquet_sink_coalesce, raw_csv_sink
from cinelake.sources import csv_scan_schema, csv_scan_text
from cinelake.schemas import FILLED_CREDIT_SCHEMA
from tests.helpers import normalize

DAY = dt.date(2026, 2, 9)


def _lines(tables, name="film_credits", fields=CREDIT_FIELDS, day=DAY):
    df = pd.read_parquet(f"{tables}/{name}.parquet")
    df = df[df.load_date == pd.Timestamp(day).date()] if df.load_date.dtype == object else df[df.load_date == pd.Timestamp(day)]
    return df[fields]


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up titles with the separator, quotes, accents, outer spaces and null markers.
    rows = [
        ("tt00000001", 'A | "Quoted" title', "  Ação  ", "\\N", "NA"),
        ("tt00000002", None, "", "x" * 5000, "a/b/c"),
    ]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string, d string")
    raw_csv_sink(df, str(tmp_path / "movies.csv"))
    back = csv_scan_text(spark, str(tmp_path / "movies.csv"))
    got = sorted(tuple(r) for r in back.collect())
    want = [rows[0], ("tt00000002", None, None, "x" * 5000, "a/b/c")]
    # An empty text and NULL both land as an empty field, as in the source files.
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert got[0] == rows[0]


def test_typed_read_by_position_keeps_short_rows(spark, tmp_path):
    path = tmp_path / "m.csv"
    header = "|".join(CREDIT_FIELDS)
    path.write_text(header + "\n" + "|".join(["tt1", "T", "T", "\\N", "90", "Drama", "7,3", "12", "actor", "P", "N", "1950", "\\N", "actor", "tt1"]) + "\n", encoding="utf-8")
    row = csv_scan_schema(spark, str(path), FILLED_CREDIT_SCHEMA).collect()[0]
    assert row.anolancamento is None and row.notamedia is None and row.numerovotos == 12 and row.anotermino is None


def test_clean_plain_and_filled(spark, sf001, tmp_path):
    src = _lines(sf001)
    clean = trusted.trusted_credits_clean(spark, sf001, DAY, str(tmp_path / "a"))
    want = src.dropna()
    assert clean.columns[:2] == ["id_IMDB", "tituloPrincipal"]
    assert normalize(clean.collect()) == normalize(want.itertuples(index=False))
    plain = trusted.trusted_credits_plain(spark, sf001, DAY, str(tmp_path / "b"))
    assert plain.count() == len(src)
    filled = trusted.trusted_credits_filled(spark, sf001, DAY, str(tmp_path / "c"))
    assert filled.count() == len(src)
    assert filled.where("anolancamento IS NULL OR notamedia IS NULL OR tempominutos IS NULL OR nomeartista IS NULL").count() == 0
    with pytest.raises(Exception):
        trusted.trusted_credits_filled(spark, sf001, DAY, str(tmp_path / "c"))


def test_series_keeps_end_year(spark, sf001, tmp_path):
    got = trusted.trusted_series(spark, sf001, DAY, str(tmp_path))
    src = _lines(sf001, "series_credits", SERIES_FIELDS).dropna()
    assert got.columns[-1] == "anotermino"
    assert normalize(got.collect()) == normalize(src.itertuples(index=False))


def test_land_raw_csv_round_trips_and_replaces_only_its_day(spark, sf001, tmp_path):
    root = str(tmp_path)
    first = {r.entity: r for r in trusted.land_raw_csv(spark, sf001, DAY, root).collect()}
    other = dt.date(2026, 2, 2)
    trusted.land_raw_csv(spark, sf001, other, root).collect()
    again = {r.entity: r for r in trusted.land_raw_csv(spark, sf001, DAY, root).collect()}
    assert first["movies"].lines == again["movies"].lines == len(_lines(sf001))
    back = csv_scan_text(spark, layout.raw_csv_dir(root, "movies", DAY))
    assert normalize(back.collect()) == normalize(_lines(sf001).itertuples(index=False))
    assert os.path.isdir(layout.raw_csv_dir(root, "movies", other))
    empty = {r.entity: r.lines for r in trusted.land_raw_csv(spark, sf001, dt.date(1999, 1, 1), root).collect()}
    assert empty == {"movies": 0, "series": 0}


def test_enrichment_batches_and_envelopes(spark, sf001, tmp_path):
    root = str(tmp_path)
    got = trusted.enrich_genre_lookup(spark, sf001, DAY, "Romance", 5, root).orderBy("position").collect()
    keys = sorted(set(_lines(sf001).query("genero == 'Romance'").id))
    assert [r.imdb_id for r in got] == keys
    assert [r.batch_no for r in got] == [(i // 5) + 1 for i in range(len(keys))]
    replies = pd.read_parquet(f"{sf001}/lookup_replies.parquet")
    ok = replies[(replies.status == 200) & replies.body.fillna("").str.lstrip().str.startswith("{")]
    ok = ok[ok.body.map(lambda b: _is_object(b))]
    found = set(ok.imdb_id)
    assert [r.found for r in got] == [k in found for k in keys]
    files = sorted(glob.glob(layout.raw_json_dir(root, DAY) + "/*/tmdb_fmovies_*.json"))
    assert len(files) == (len(keys) + 4) // 5
    docs = [d for f in files for d in json.loads(open(f, encoding="utf-8").read())["movies"]]
    assert len(docs) == sum(r.found for r in got)
    assert "runtime" in docs[0]


def _is_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_daily_refresh_is_repeatable(spark, sf001, tmp_path):
    root = str(tmp_path)
    first = normalize(trusted.daily_lake_refresh(spark, sf001, DAY, root=root).collect())
    second = normalize(trusted.daily_lake_refresh(spark, sf001, DAY, root=root).collect())
    assert first == second and sum(first.values()) > 0
    assert os.path.isdir(layout.trusted_csv(root)) and os.path.isdir(layout.trusted_json(root))


def test_backfill_resumes_and_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path)
    a, z = dt.date(2026, 1, 12), dt.date(2026, 2, 2)
    first = normalize(trusted.backfill_load_dates(spark, sf001, a, z, root).collect())
    stamp = os.path.getmtime(layout.trusted_csv_dated(root, a) + "/_SUCCESS")
    second = normalize(trusted.backfill_load_dates(spark, sf001, a, z, root).collect())
    assert first == second
    assert os.path.getmtime(layout.trusted_csv_dated(root, a) + "/_SUCCESS") == stamp
    credits = pd.read_parquet(f"{sf001}/film_credits.parquet")
    want = []
    for d, g in credits.groupby("load_date"):
        d = pd.Timestamp(d).date()
        if a <= d <= z:
            want.append((d, len(g), len(g[CREDIT_FIELDS].dropna())))
    assert first == normalize(want)
    assert not os.path.exists(layout.trusted_csv_dated(root, dt.date(2026, 1, 5)))


def test_single_file_sink(spark, tmp_path):
    df = spark.range(100).repartition(5)
    parquet_sink_coalesce(df, str(tmp_path / "one"))
    assert len(glob.glob(str(tmp_path / "one" / "*.parquet"))) == 1


def test_clean_documents_dedups(spark, sf001, tmp_path):
    got = trusted.trusted_movies_clean(spark, sf001, dt.date(2026, 1, 19), str(tmp_path))
    assert "vote_count" not in got.columns and got.count() == got.distinct().count()
    assert got.where("id IS NULL OR popularity IS NULL OR vote_average IS NULL").count() == 0


def test_the_writer_of_the_single_file_reads_less_than_it_writes(spark, sf001, tmp_path, monkeypatch):
    read = []

    def write(df, path, n):
        read.extend(os.path.getsize(unquote(urlparse(f).path)) for f in df.inputFiles())
        parquet_sink_coalesce(df, path, n)

    monkeypatch.setattr(trusted, "parquet_sink_coalesce", write, raising=False)
    assert trusted.compact_json_lines(spark, sf001, str(tmp_path)).count() > 0
    (written,) = tmp_path.glob(f"{layout.trusted_json_lines('.')}/*.parquet")
    assert 0 < sum(read) < os.path.getsize(written)
