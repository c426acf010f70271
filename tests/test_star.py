"""The star schema and its wide table against plain-Python selection rules."""

from __future__ import annotations

import pandas as pd
import pytest

from cinelake import layout
from cinelake.plans import star
from tests import brute
from tests.helpers import normalize


@pytest.fixture(scope="module")
def expected_wide(sf001):
    credits = pd.read_parquet(f"{sf001}/film_credits.parquet")
    lines = brute.current_lines(credits, complete_only=True)
    docs = brute.chosen_documents(sf001)
    rows = []
    for key, line in lines.items():
        d = docs.get(key)
        if d is None:
            continue
        rows.append((
            key, d["id"], brute.dot_decimal(line["notamedia"]), brute.whole(line["numerovotos"]),
            d["popularity"], d["vote_average"], d["vote_count"], d["genre_ids"], d["original_language"],
            d["release_date"], line["anolancamento"], line["genero"], line["titulopincipal"],
        ))
    return rows


def test_wide_table_matches_selection_rules(spark, sf001, expected_wide, tmp_path):
    result = star.build_wide_table(spark, sf001, str(tmp_path))
    assert result.columns == [
        "idImdb", "idTmdb", "notaMedia", "numeroVotos", "popularity", "voteAverage", "voteCount",
        "genres", "originalLanguage", "releaseDate", "anoLancamento", "genero", "tituloPrincipal",
    ]
    assert normalize(result.collect()) == normalize(expected_wide)
    assert result.select("idImdb").distinct().count() == result.count()


def test_wide_table_refuses_to_overwrite(spark, sf0001, tmp_path):
    star.build_wide_table(spark, sf0001, str(tmp_path))
    with pytest.raises(Exception):
        star.build_wide_table(spark, sf0001, str(tmp_path))
    assert (tmp_path / layout.processed_wide("").lstrip("/")).exists()


def test_fact_matches_wide_table(spark, sf001, expected_wide):
    fact = star.fact_movies(spark, sf001)
    assert normalize(fact.collect()) == normalize([r[:7] for r in expected_wide])


def test_dim_tmdb_one_row_per_document_id(spark, sf001):
    dim = star.dim_tmdb(spark, sf001)
    docs = [d for d in brute.documents(sf001) if d["id"] is not None]
    best = {}
    for d in docs:
        key = (d["load_date"], brute._desc_key(d["vote_count"]), brute._desc_key(d["popularity"]), d["file_path"])
        if d["id"] not in best or key > best[d["id"]][0]:
            best[d["id"]] = (key, d)
    want = [(k, v["genre_ids"], v["original_language"], v["release_date"]) for k, (_, v) in best.items()]
    assert normalize(dim.collect()) == normalize(want)
