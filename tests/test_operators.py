"""Edge cases of the column functions and DataFrame operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.functions.parse import dot_decimal, null_tokens, split_list, whole_number
from cinelake.functions.paths import load_date_from_path
from cinelake.operators import enrich
from cinelake.operators.latest import ASC, DESC, pick_max, pick_one
from cinelake.operators.transforms import (
    drop_null_rows,
    fill_columns_text,
    fill_columns_zero,
    fill_numeric_zero,
    filter_isin,
    rename_columns,
)
from cinelake.schemas import DEFAULT_NULL_TOKENS
from cinelake.sinks import raw_csv_sink
from cinelake.sources import csv_scan_text


def test_number_parsing_accepts_only_plain_numbers(spark):
    values = ["7.3", "7,3", "\\N", "NA", " 7", "-3", "10", None, "1e3", "7."]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(dot_decimal("t").alias("d"), whole_number("t").alias("w")).collect()
    assert [r.d for r in rows] == [7.3, None, None, None, None, -3.0, 10.0, None, None, None]
    assert [r.w for r in rows] == [None, None, None, None, None, -3, 10, None, None, None]


def test_split_list_trims_lowercases_and_drops_markers(spark):
    df = spark.createDataFrame([("Drama, romance,,\\N, Drama",), (None,), ("\\N",)], "g string")
    got = [r.g for r in df.select(split_list("g").alias("g")).collect()]
    assert got == [["drama", "romance", "drama"], [], []]


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", "na", "N/A", " NA", "", "x", None]], "t string")
    got = [r.t for r in df.select(null_tokens("t", DEFAULT_NULL_TOKENS).alias("t")).collect()]
    assert got == [None, "na", None, " NA", None, "x", None]


def test_load_date_from_path(spark):
    df = spark.createDataFrame(
        [("Raw/Local/JSON/Movies/2026/01/05/run1/a.json",), ("x/2026/13/40/a.json",), ("no/date.json",)], "p string"
    )
    got = [r.d for r in df.select(load_date_from_path("p").alias("d")).collect()]
    assert got == [dt.date(2026, 1, 5), None, None]


def test_pick_one_orders_with_nulls_first_ascending(spark):
    rows = [
        ("a", dt.date(2026, 1, 5), "x", "late-but-old-date"),
        ("a", dt.date(2026, 1, 12), "b", "second"),
        ("a", dt.date(2026, 1, 12), None, "winner-null-first"),
        ("b", dt.date(2026, 1, 5), "z", "only"),
    ]
    df = spark.createDataFrame(rows, "k string, d date, n string, v string")
    got = {r.k: r.v for r in pick_one(df, ["k"], [("d", DESC), ("n", ASC)], ["v"]).collect()}
    assert got == {"a": "winner-null-first", "b": "only"}


def test_pick_max_puts_nulls_last(spark):
    df = spark.createDataFrame([("a", None, "null"), ("a", 1.0, "one"), ("b", None, "only")], "k string, p double, v string")
    got = {r.k: r.v for r in pick_max(df, ["k"], ["p"], ["v"]).collect()}
    assert got == {"a": "one", "b": "only"}


def test_trusted_null_rules(spark):
    df = spark.createDataFrame([("\\N", "NA", "x"), (None, "a", "b"), ("", "a", "b")], "a string, b string, c string")
    assert drop_null_rows(df).count() == 2
    renamed = rename_columns(df, {"A": "first", "missing": "ignored"})
    assert renamed.columns == ["first", "b", "c"]


def test_fills(spark):
    df = spark.createDataFrame([(None, None, float("nan"), None)], "n bigint, t string, d double, s string")
    row = fill_columns_zero(df, ["n", "t", "d"]).collect()[0]
    assert row.n == 0 and row.t == "0" and row.d != row.d
    row = fill_numeric_zero(df).collect()[0]
    assert row.n == 0 and row.d == 0.0 and row.t is None
    row = fill_columns_text(df, ["s", "t"]).collect()[0]
    assert row.s == "null" and row.t == "null"


def test_filter_isin_is_whole_value_and_case_sensitive(spark):
    df = spark.createDataFrame([(g,) for g in ["Romance", "Drama,Romance", "romance", None]], "genero string")
    assert [r.genero for r in filter_isin(df, "genero", ["Romance"]).collect()] == ["Romance"]


@pytest.mark.parametrize("n,batches", [(0, 0), (1, 1), (1000, 1), (1001, 2), (2500, 3)])
def test_batches(spark, n, batches):
    keys = spark.range(n).select(F.format_string("tt%08d", "id").alias("id")).repartition(7)
    out = enrich.assign_batches(keys, "id", 1000)
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, n + 1))
    assert [r.id for r in rows] == sorted(f"tt{i:08d}" for i in range(n))
    assert len({r.batch_no for r in rows}) == batches
    assert all(r.batch_no == (r.position - 1) // 1000 + 1 for r in rows)
    assert enrich.batch_count(keys, 1000).first()[0] == batches


def test_pack_envelopes_keeps_order_and_empty_batches(spark):
    rows = [(1, 2, '{"id": 2}'), (1, 1, '{"id": 1}'), (2, 3, None)]
    df = spark.createDataFrame(rows, "batch_no int, position int, body string")
    got = {r.batch_no: r.text for r in enrich.pack_envelopes(df).collect()}
    assert got == {1: '{"movies": [{"id": 1}, {"id": 2}]}', 2: '{"movies": []}'}


def test_service_lookup_retries_transient_errors(spark):
    # Made-up service replies: one key needs a retry after a rate limit, one is unknown.
    def factory():
        calls = {}

        def fetch(key):
            calls[key] = calls.get(key, 0) + 1
            if key == "tt1" and calls[key] == 1:
                return 429, None
            if key == "tt2":
                return 404, '{"success": false}'
            return 200, '{"id": 1}'

        return fetch

    keys = spark.createDataFrame([("tt1",), ("tt2",)], "id string").coalesce(1)
    got = {r.id: (r.status, r.attempts) for r in enrich.lookup_service(keys, "id", factory, backoff_seconds=0).collect()}
    assert got == {"tt1": (200, 2), "tt2": (404, 1)}


def test_latest_write_wins_in_any_session_time_zone(spark):
    # Local times inside a daylight-saving fall-back hour of the session zone.
    rows = [("a", dt.datetime(2026, 11, 1, 1, 30, 0, 5)), ("a", dt.datetime(2026, 11, 1, 1, 10)), ("b", dt.datetime(1969, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz").withColumn("v", F.col("t").cast("string"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.k: r.t for r in pick_one(df, ["k"], [("t", DESC)], ["t"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"a": dt.datetime(2026, 11, 1, 1, 30, 0, 5), "b": dt.datetime(1969, 12, 31, 23, 59, 59)}


def test_landed_text_comes_back_unchanged(spark, tmp_path):
    # Values made up to be hard for delimited text.
    values = ["a", "", None, " ", " a ", "a|b", '"', 'a "b" c', '""', "a\nb", "a\r\nb", "a\rb", "\n", "\\N", "\\", 'a\\"', "NA", "é", "#x", ","]
    rows = [(str(i), v, w) for i, (v, w) in enumerate(zip(values, values[::-1]))]
    raw_csv_sink(spark.createDataFrame(rows, "id string, v string, w string").coalesce(1), str(tmp_path / "landed"), rows_per_file=7)
    assert sorted(map(tuple, csv_scan_text(spark, str(tmp_path / "landed")).collect())) == sorted(rows)
