"""Document reports against plain-Python versions, on the regular and the odd tables."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.functions.text import casefold
from cinelake.plans import documents
from tests import brute
from tests.helpers import normalize

# "odd" is a small copy of the tables with NULLs, repeated rows and repeated keys.
SCALES = ["sf0.01", "odd"]


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _norm_title(t):
    d = unicodedata.normalize("NFKD", t)
    d = "".join(c for c in d if not unicodedata.combining(c))
    return " ".join(d.casefold().strip().split())


@pytest.mark.parametrize("scale", SCALES)
def test_language_and_genre_summaries(spark, data_dir, scale):
    tables = str(data_dir / scale)
    chosen = brute.chosen_documents(tables).values()
    groups = defaultdict(list)
    for d in chosen:
        groups[d["original_language"]].append(d)
    want = [
        (lang, len(ds), _mean([d["popularity"] for d in ds]), max([d["popularity"] for d in ds if d["popularity"] is not None], default=None),
         _mean([d["vote_average"] for d in ds]))
        for lang, ds in groups.items()
    ]
    assert normalize(documents.language_popularity(spark, tables).collect()) == normalize(want)

    codes = defaultdict(list)
    for d in chosen:
        for c in set(d["genre_ids"] or []):
            if c is not None:
                codes[c].append(d)
    want = [(c, len(ds), _mean([d["vote_average"] for d in ds]), _mean([d["popularity"] for d in ds])) for c, ds in codes.items()]
    assert normalize(documents.tmdb_genre_summary(spark, tables).collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_popularity_rank(spark, data_dir, scale):
    tables = str(data_dir / scale)
    groups = defaultdict(list)
    for d in brute.chosen_documents(tables).values():
        if d["popularity"] is not None and d["original_language"] is not None:
            groups[d["original_language"]].append(d)
    want = []
    for lang, ds in groups.items():
        ds.sort(key=lambda d: (-d["popularity"], d["imdb_id"]))
        want += [(lang, i + 1, d["imdb_id"], d["title"], d["popularity"]) for i, d in enumerate(ds[:10])]
    assert normalize(documents.popularity_rank_by_language(spark, tables).collect()) == normalize(want)


@pytest.mark.parametrize("scale", SCALES)
def test_title_mismatch_and_rating_gap(spark, data_dir, scale):
    tables = str(data_dir / scale)
    lines = brute.current_lines(pd.read_parquet(f"{tables}/film_credits.parquet"))
    docs = brute.chosen_documents(tables)
    mismatch, gaps = [], []
    for key, line in lines.items():
        d = docs.get(key)
        if d is None:
            continue
        a, b = line["titulopincipal"], d["title"]
        if a is not None and b is not None and _norm_title(a) != _norm_title(b):
            mismatch.append((key, a, b))
        r = brute.dot_decimal(line["notamedia"])
        if r is not None and d["vote_average"] is not None:
            gaps.append((key, r, d["vote_average"], d["vote_average"] - r))
    assert normalize(documents.title_mismatch_report(spark, tables).collect()) == normalize(mismatch)
    assert normalize(documents.rating_gap_by_title(spark, tables).collect()) == normalize(gaps)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicates_and_drift(spark, data_dir, scale):
    tables = str(data_dir / scale)
    docs = brute.documents(tables)
    by_key = defaultdict(list)
    for d in docs:
        if d["imdb_id"] is not None:
            by_key[d["imdb_id"]].append(d)

    def canon(v):
        if isinstance(v, dict):
            return tuple(sorted((k, canon(x)) for k, x in v.items()))
        if isinstance(v, list):
            return ("list", tuple(canon(x) for x in v))
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        return float(v)

    want = [
        (k, len(ds), len({d["file_path"] for d in ds}), len({canon(d["_raw"]) for d in ds}),
         min(d["load_date"] for d in ds), max(d["load_date"] for d in ds))
        for k, ds in by_key.items() if len(ds) >= 2
    ]
    assert normalize(documents.duplicate_document_report(spark, tables).collect()) == normalize(want)

    present = Counter(k for d in docs for k in set(d["_raw"]))
    drift = [(f, "extra", n) for f, n in present.items() if f not in brute.FIELDS]
    drift += [(f, "missing", len(docs) - present.get(f, 0)) for f in brute.FIELDS if len(docs) - present.get(f, 0) > 0]
    assert normalize(documents.schema_drift_fields(spark, tables).collect()) == normalize(drift)


@pytest.mark.parametrize("scale", SCALES)
def test_envelope_stats_and_quarantine(spark, data_dir, scale):
    tables = str(data_dir / scale)
    files = pd.read_parquet(f"{tables}/envelope_files.parquet")
    stats = defaultdict(lambda: [0, 0, 0, None, 0])
    bad = []
    for path, content in zip(files.file_path, files.content):
        day = brute.folder_date(path)
        s = stats[day]
        s[0] += 1
        movies = None
        if path.endswith(".json"):
            try:
                value = json.loads(content)
                if isinstance(value, dict) and isinstance(value.get("movies"), list):
                    movies = value["movies"]
            except ValueError:
                pass
        if movies is not None:
            s[1] += 1
            s[2] += len(movies)
            s[3] = max(s[3] or 0, len(movies))
            s[4] += len(movies) > 1000
        if not path.endswith(".json"):
            bad.append((path, day, "not_json"))
        elif content.strip() == "":
            bad.append((path, day, "empty"))
        elif movies is None:
            bad.append((path, day, "malformed"))
        elif not movies:
            bad.append((path, day, "no_documents"))
    want = [(d, *s) for d, s in stats.items()]
    assert normalize(documents.envelope_batch_stats(spark, tables).collect()) == normalize(want)
    assert normalize(documents.bad_envelopes(spark.read.parquet(f"{tables}/envelope_files.parquet")).drop("content").collect()) == normalize(bad)


@pytest.mark.parametrize("scale", SCALES)
def test_term_counts(spark, data_dir, scale):
    tables = str(data_dir / scale)
    docs = Counter()
    occ = Counter()
    for d in brute.chosen_documents(tables).values():
        words = [w.casefold() for w in regex.findall(r"\p{L}+", d["overview"] or "")]
        occ.update(words)
        docs.update(set(words))
    want = [(t, docs[t], occ[t]) for t in occ]
    assert normalize(documents.overview_term_counts(spark, tables).collect()) == normalize(want)


def test_words_are_case_folded(spark):
    words = ["ſol", "µm", "ﬁm", "STRASSE", "Straße", "ΟΔΟΣ", "οδός", "İzmir", "ŉa", "Ꭰꭰ", "ǅ", "Éa", "𐐀b", "ẞ"]
    everything = "".join(ch for ch in map(chr, range(0x3000)) if ch.isalpha() and ch.casefold() != ch)
    rows = spark.createDataFrame([(w,) for w in [*words, *everything, None]], "w string")
    got = rows.select("w", casefold(F.col("w"))).collect()
    assert [(w, f) for w, f in got if f != (w and w.casefold())] == []


def test_good_files_reach_the_trusted_table(spark, data_dir, tmp_path):
    tables, root = str(data_dir / "odd"), str(tmp_path)
    for _ in range(2):  # a rerun adds nothing
        bad = documents.quarantine_bad_envelopes(spark, tables, root).collect()
        loaded = spark.read.parquet(layout.trusted_json(root))
        want = Counter((d["file_path"], d["load_date"], d["imdb_id"]) for d in brute.documents(tables))
        assert Counter(map(tuple, loaded.select("file_path", "load_date", "imdb_id").collect())) == want
    assert bad and not {r.file_path for r in bad} & {path for path, _, _ in want}


@pytest.mark.parametrize("scale", SCALES)
def test_title_normalized_match(spark, data_dir, scale):
    tables = str(data_dir / scale)
    credits = pd.read_parquet(f"{tables}/film_credits.parquet")
    index = defaultdict(set)
    for row in credits.itertuples():
        for t in (row.titulopincipal, row.titulooriginal):
            if t is not None and row.anolancamento is not None:
                index[(_norm_title(t), row.anolancamento)].add(row.id)
    cands = defaultdict(set)
    ids = set()
    for d in brute.documents(tables):
        if d["imdb_id"] is not None or d["id"] is None:
            continue
        ids.add(d["id"])
        year = (d["release_date"] or "")[:4] if d["release_date"] is not None else None
        for t in (d["title"], d["original_title"]):
            if t is not None and year is not None:
                cands[d["id"]] |= index.get((_norm_title(t), year), set())
    want = [(i, next(iter(cands[i])) if len(cands[i]) == 1 else None, len(cands[i])) for i in ids]
    assert normalize(documents.title_normalized_match(spark, tables).collect()) == normalize(want)
