"""Reports without reference SQL, against plain-Python versions on the
regular and the odd tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pandas as pd
import pytest

from cinelake.plans import catalog, documents, quality, trusted
from cinelake.schemas import DEFAULT_NULL_TOKENS
from tests import brute
from tests.helpers import normalize

# "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [{k: (None if not isinstance(v, (list, str)) and pd.isna(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


@pytest.mark.parametrize("scale", SCALES)
def test_validation_rules(spark, data_dir, scale, tmp_path):
    tables = str(data_dir / scale)
    want = []
    for r in _rows(pd.read_parquet(f"{tables}/film_credits.parquet")):
        fails = []
        if not re.fullmatch(r"tt[0-9]{7,}", r["id"]):
            fails.append("bad_id")
        if any(r[c] is None for c in brute.CSV):
            fails.append("missing_field")

        def marker_or(v, ok):
            return v is not None and v != "\\N" and not ok(v)

        if marker_or(r["anolancamento"], lambda v: re.fullmatch(r"[0-9]{4}", v) and 1870 <= int(v) <= 2030):
            fails.append("bad_year")
        if marker_or(r["tempominutos"], lambda v: re.fullmatch(r"[0-9]+", v)):
            fails.append("bad_runtime")
        if marker_or(r["notamedia"], lambda v: re.fullmatch(r"[0-9]+\.[0-9]", v) and 1.0 <= float(v) <= 10.0):
            fails.append("bad_rating")
        if marker_or(r["numerovotos"], lambda v: re.fullmatch(r"[0-9]+", v)):
            fails.append("bad_votes")
        if r["generoartista"] is not None and r["generoartista"] not in ("actor", "actress"):
            fails.append("bad_gender")
        want += [(r["id"], r["nomeartista"], r["load_date"], r["landed_at"], f) for f in fails]
    got = quality.validate_credit_rows(spark, tables, str(tmp_path))
    assert normalize(got.collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_null_token_scan(spark, data_dir, scale):
    tables = str(data_dir / scale)
    types = quality.NULL_TOKEN_TYPES
    want = []
    for r in _rows(pd.read_parquet(f"{tables}/film_credits.parquet")):
        out = []
        for c in brute.CSV:
            v = r[c]
            if v is None or v in DEFAULT_NULL_TOKENS:
                v = None
            elif types.get(c) == "double":
                v = brute.dot_decimal(v)
            elif c in types:
                v = brute.whole(v)
            out.append(v)
        want.append((*out, r["load_date"]))
    assert normalize(quality.csv_null_token_scan(spark, tables).collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_dim_artist_and_costars(spark, data_dir, scale):
    tables = str(data_dir / scale)
    rows = [r for r in _rows(pd.read_parquet(f"{tables}/film_credits.parquet")) if r["nomeartista"] is not None]
    best, titles = {}, defaultdict(set)
    for r in rows:
        rest = tuple((r[c] is not None, r[c] or "") for c in ("personagem", "generoartista", "anonascimento", "anofalecimento", "profissao"))
        # Lines that tie on the stated order are told apart by their remaining fields (NULL first).
        key = (-pd.Timestamp(r["load_date"]).value, -pd.Timestamp(r["landed_at"]).value, r["id"], *rest)
        if r["nomeartista"] not in best or key < best[r["nomeartista"]][0]:
            best[r["nomeartista"]] = (key, r)
        titles[r["nomeartista"]].add(r["id"])

    def digits(v):
        return int(v) if v is not None and re.fullmatch(r"[0-9]+", v) else None

    want = [
        (n, r["generoartista"], digits(r["anonascimento"]), digits(r["anofalecimento"]), r["profissao"], len(titles[n]))
        for n, (_, r) in best.items()
    ]
    assert normalize(catalog.dim_artist(spark, tables).collect()) == normalize(want)

    cast = defaultdict(set)
    for r in rows:
        cast[r["id"]].add(r["nomeartista"])
    shared = defaultdict(int)
    for members in cast.values():
        if len(members) > 500:
            continue
        m = sorted(members)
        for i in range(len(m)):
            for j in range(i + 1, len(m)):
                shared[(m[i], m[j])] += 1
    want = [(a, b, n) for (a, b), n in shared.items() if n >= 2]
    assert normalize(catalog.costar_pairs(spark, tables).collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_rating_changes(spark, data_dir, scale):
    tables = str(data_dir / scale)
    per = {}
    for r in _rows(pd.read_parquet(f"{tables}/film_credits.parquet")):
        key = (-pd.Timestamp(r["landed_at"]).value, (r["nomeartista"] is not None, r["nomeartista"] or ""), (r["personagem"] is not None, r["personagem"] or ""))
        k = (r["id"], r["load_date"])
        if k not in per or key < per[k][0]:
            per[k] = (key, r)
    by_id = defaultdict(list)
    for (i, d), (_, r) in per.items():
        by_id[i].append((d, brute.dot_decimal(r["notamedia"]), brute.whole(r["numerovotos"])))
    want = []
    for i, seq in by_id.items():
        seq.sort()
        for (d0, r0, v0), (d1, r1, v1) in zip(seq, seq[1:]):
            if r0 != r1 or v0 != v1:
                want.append((i, d0, d1, r0, r1, v0, v1))
    assert normalize(catalog.rating_change_between_loads(spark, tables).collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_and_compaction(spark, data_dir, scale, tmp_path):
    tables = str(data_dir / scale)
    credits = set(pd.read_parquet(f"{tables}/film_credits.parquet").id)
    docs = {d["imdb_id"] for d in brute.documents(tables) if d["imdb_id"] is not None}
    replies = pd.read_parquet(f"{tables}/lookup_replies.parquet")

    def obj(b):
        try:
            return isinstance(json.loads(b), dict)
        except (TypeError, ValueError):
            return False

    ok = set(replies[(replies.status == 200) & replies.body.map(obj)].imdb_id)
    keys = credits | docs | set(replies.imdb_id)
    combos = defaultdict(int)
    for k in keys:
        combos[(k in credits, k in docs, k in ok)] += 1
    assert normalize(documents.cross_source_coverage(spark, tables).collect()) == normalize([(*c, n) for c, n in combos.items()])

    want = []
    for body in replies[replies.status == 200].body:
        if not obj(body):
            continue
        d = json.loads(body)
        row = [d.get(f) for f in brute.FIELDS]
        if any(v is None for v in row):
            continue
        want.append(tuple(row))
    got = trusted.compact_json_lines(spark, tables, str(tmp_path))
    assert normalize(got.collect()) == normalize(want)
    assert len(list(tmp_path.glob("Trusted/Parquet/Movies/JSONLines/*.parquet"))) == 1
