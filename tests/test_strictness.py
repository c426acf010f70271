"""Text that is nearly, but not quite, what a job expects.  All rows are made up."""

import datetime as dt

import pytest

from cinelake.functions.json import envelope_documents, is_json_object
from cinelake.functions.parse import dot_decimal, whole_number
from cinelake.operators import model
from cinelake.operators.latest import pick_one
from cinelake.plans import trusted


@pytest.mark.parametrize("template,good", [("{x}", True), ("\n {x}\n", True), ("{x} tail", False), ("{x}{x}", False), ("{x},{x}", False), ("[{x}]", False), ("", False)])
def test_exactly_one_json_object(spark, template, good):
    for body in ('{"movies": [{"id": 1}]}', '{"movies": []}'):
        row = spark.createDataFrame([(template.replace("{x}", body),)], "t string").select(is_json_object("t").alias("ok"), envelope_documents("t").isNotNull().alias("docs")).first()
        assert tuple(row) == (good, good)


def test_cut_off_or_single_quoted_json_is_refused(spark):
    body = '{"id": 1, "title": "a } b", "genre_ids": [1, 2]}'
    rows = [(body[:n],) for n in range(len(body))] + [("{'id': 1}",), (None,)]
    assert spark.createDataFrame(rows, "t string").where(is_json_object("t")).count() == 0


def test_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("1999\n", "7.5\n", "1999")], "a string, b string, c string").select(whole_number("a"), dot_decimal("b"), whole_number("c")).first()
    assert tuple(row) == (None, None, 1999)


def test_null_comes_last_in_descending_order(spark):
    rows = spark.createDataFrame([("k", None, "null"), ("k", 1, "one"), ("k", 2, "two")], "key string, n int, name string")
    assert pick_one(rows, ["key"], [("n", "desc")], ["name"]).first().name == "two"


def test_titles_that_share_or_lack_a_document_id_keep_their_own_document(spark):
    titles = spark.createDataFrame([(k, 1.0, 1, "1999", "Drama", k) for k in "abc"], "idImdb string, notaMedia double, numeroVotos long, anoLancamento string, genero string, tituloPrincipal string")
    docs = spark.createDataFrame(
        [("a", 7, [1]), ("b", 7, [2]), ("c", None, [3])], "idImdb string, idTmdb int, generos array<int>"
    ).selectExpr("*", "1.0D popularity", "1.0D voteAverage", "1 voteCount", "'en' originalLanguage", "'' releaseDate")
    got = {r.idImdb: (r.idTmdb, r.genres) for r in model.wide_result(spark, titles, docs).collect()}
    assert got == {"a": (7, [1]), "b": (7, [2]), "c": (None, [3])}


def test_backfill_rebuilds_only_dates_whose_source_changed(spark, sf0001, tmp_path):
    credits = spark.read.parquet(f"{sf0001}/film_credits.parquet")
    days = [r[0] for r in credits.select("load_date").distinct().orderBy("load_date").limit(2).collect()]
    few = credits.where(credits.load_date.isin(days))
    root = str(tmp_path / "2026/01/02/lake")
    few.where(few.id != few.select("id").first()[0]).write.parquet(str(tmp_path / "one/film_credits.parquet"))
    few.write.parquet(str(tmp_path / "two/film_credits.parquet"))
    for name in ("one", "two", "two"):
        source = spark.read.parquet(str(tmp_path / name / "film_credits.parquet"))
        got = {r.load_date: (r.rows_in, r.rows_out) for r in trusted.backfill_load_dates(spark, str(tmp_path / name), root=root).collect()}
        assert got == {d: (source.where(source.load_date == d).count(), source.where(source.load_date == d).na.drop(subset=trusted.CREDIT_FIELDS).count()) for d in days}


def test_a_rerun_with_larger_batches_and_days_without_rows(spark, sf0001, tmp_path):
    first = trusted.daily_lake_refresh(spark, sf0001, batch_size=1, root=str(tmp_path)).collect()
    again = trusted.daily_lake_refresh(spark, sf0001, root=str(tmp_path)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    documents = spark.read.parquet(trusted.layout.trusted_json(str(tmp_path)))
    assert documents.count() == documents.select("imdb_id").distinct().count()
    assert trusted.daily_lake_refresh(spark, sf0001, genre="No such genre").count() == 0
    assert trusted.daily_lake_refresh(spark, sf0001, load_date=dt.date(1999, 1, 1)).count() == 0
