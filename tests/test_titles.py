"""Careers, genre codes and inferred document fields, on rows made up for the tests."""

from __future__ import annotations

import json
from collections import defaultdict

from cinelake import layout
from cinelake.plans import titles
from cinelake.sources import raw_table


def envelope_table(spark, folder, contents: dict[str, str]) -> str:
    spark.createDataFrame(list(contents.items()), "file_path string, content string").write.parquet(f"{folder}/envelope_files.parquet")
    return str(folder)


def test_careers_match_plain_python(spark, sf0001):
    credits = raw_table(spark, sf0001, "film_credits")
    year = {r.id: r.year for r in titles.title_facts(credits).select("id", "year").collect()}
    years = defaultdict(set)
    for r in credits.where("nomeartista is not null").select("id", "nomeartista").distinct().collect():
        years[r.nomeartista] |= {year[r.id]} - {None}
    want = {a: (min(y, default=None), max(y, default=None), sorted({x - x % 10 for x in y})) for a, y in years.items()}
    got = {r.nomeartista: (r.first_year, r.last_year, r.active_decades) for r in titles.artist_career_span(spark, sf0001).collect()}
    assert got == want


def test_genre_codes_take_the_name_of_greatest_agreement(spark, tmp_path):
    lines = [("tt1", "Drama, romance"), ("tt2", "drama,\\N"), ("tt3", "Comedy"), ("tt9", "Drama"), ("tt4", None)]
    spark.createDataFrame(lines, "id string, genero string").write.parquet(f"{tmp_path}/film_credits.parquet")
    codes = {"tt1": [18, 10749], "tt2": [18], "tt3": [35, None], "tt4": [99], "tt8": [7]}
    text = json.dumps({"movies": [{"imdb_id": k, "genre_ids": v} for k, v in codes.items()]})
    folder = envelope_table(spark, tmp_path, {"Raw/Local/JSON/Movies/2026/01/05/a/x.json": text})
    got = {tuple(r) for r in titles.genre_code_names(spark, folder).collect()}
    assert got == {(18, "drama", 1.0, 2), (10749, "romance", 1.0, 1), (35, "comedy", 1.0, 1), (99, None, None, 1)}
