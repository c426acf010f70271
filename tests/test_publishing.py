"""Title documents, packed files and inferred types against plain Python."""

from __future__ import annotations

import glob
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from cinelake import layout
from cinelake.plans import publishing
from cinelake.schemas import CREDIT_FIELDS, SERIES_FIELDS
from tests import brute


def rows(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def plain_catalog(spark, folder):
    documents = brute.chosen_documents(folder)
    for kind, name, fields in (("movie", "film_credits", CREDIT_FIELDS), ("series", "series_credits", SERIES_FIELDS)):
        titles = defaultdict(list)
        for r in rows(spark, folder, name):
            titles[r["id"]].append(r)
        text = lambda v: (v is not None, v or "")
        order = ["nomeartista", "personagem", *(f for f in fields if f not in ("nomeartista", "personagem"))]
        for key, lines in titles.items():
            day = max((r["load_date"], r["landed_at"]) for r in lines)
            line = min((r for r in lines if (r["load_date"], r["landed_at"]) == day), key=lambda r: [text(r[f]) for f in order])
            genres = {g.strip(" ").lower() for g in (line["genero"] or "").split(",")} - {"", "\\n"}
            doc = documents.get(key, {}) if kind == "movie" else {}
            year = brute.whole(line["anolancamento"])
            artists = sorted({r["nomeartista"] for r in lines} - {None})
            yield kind, key, line["titulopincipal"], year, brute.dot_decimal(line["notamedia"]), sorted(genres), artists, doc.get("id"), doc.get("overview")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_one_document_per_title(spark, data_dir, tmp_path, name):
    folder = str(data_dir / name)
    got = publishing.title_catalog(spark, folder, root=str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_catalog(spark, folder)))
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(layout.title_catalog(str(tmp_path)) + "/part-*"))
    assert len(text.splitlines()) == len(got) and "\\u00" not in text


@pytest.mark.parametrize("most_bytes", [3_000, 8_000_000])
def test_packed_files_hold_every_document_once(spark, data_dir, tmp_path, most_bytes):
    folder = str(data_dir / "odd")
    got = {r.load_date: r for r in publishing.compact_raw_batches(spark, folder, most_bytes, str(tmp_path)).collect()}
    want = defaultdict(list)
    for d in brute.documents(folder):
        want[d["load_date"]].append((d["file_path"], json.dumps(d["_raw"], sort_keys=True)))
    want.pop(None, None)
    assert set(got) == set(want)
    for day, docs in want.items():
        files = glob.glob(layout.dated(layout.packed_json_root(str(tmp_path)), day) + "/*/*.jsonl")
        lines = [open(f, encoding="utf-8", newline="").read().split("\n")[:-1] for f in files]
        assert Counter(json.dumps(json.loads(x), sort_keys=True) for f in lines for x in f) == Counter(d for _, d in docs)
        sizes = list(map(os.path.getsize, files))
        assert all(size <= most_bytes or len(x) == 1 for size, x in zip(sizes, lines))
        row = got[day]
        assert (row.files_in, row.documents, row.files_out, row.bytes) == (len({p for p, _ in docs}), len(docs), len(files), sum(sizes))
        assert len(files) <= 1 + 2 * sum(sizes) / most_bytes


def plain_types(values):
    def fit(texts):
        whole = lambda v: re.fullmatch(r"-?[0-9]+", v, re.ASCII) and -(2**63) <= int(v) < 2**63
        number = lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v, re.ASCII)
        return "string" if not texts or not all(map(number, texts)) else "bigint" if all(map(whole, texts)) else "double"

    values = [v for v in values if v is not None]
    real = [v for v in values if v not in ("\\N", "NA")]
    return fit(values), fit(real), len(values) - len(real), sum(not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in real)


def test_types_fit_all_load_dates(spark, data_dir, tmp_path):
    folder = str(data_dir / "odd")
    got = {(r[0], r[1]): tuple(r)[2:] for r in publishing.infer_csv_types(spark, folder, str(tmp_path)).collect()}
    for dataset, name, fields in (("movies", "film_credits", CREDIT_FIELDS), ("series", "series_credits", SERIES_FIELDS)):
        lines = rows(spark, folder, name)
        assert {f: got.pop((dataset, f)) for f in fields} == {f: plain_types([r[f] for r in lines]) for f in fields}
        assert spark.read.parquet(layout.typed_lines(str(tmp_path), dataset)).count() == len(lines)
    assert not got
    odd = spark.createDataFrame([("1", "9223372036854775808", "1\n", "NA"), ("\\N", "-2", "2", None)], "a string, b string, c string, d string")
    assert [tuple(r)[1:] for r in publishing.column_types(odd, odd.columns).collect()] == [("string", "bigint", 1, 0), ("double", "double", 0, 0), ("string", "string", 0, 1), ("string", "string", 1, 0)]
