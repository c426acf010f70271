"""Graph, near-duplicate, estimate, sampling and learning jobs against
brute-force versions and their accuracy targets."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from cinelake.operators import graph, similarity
from cinelake.plans import analytics, catalog
from tests import brute
from tests.helpers import normalize


def _edges(tables):
    df = pd.read_parquet(f"{tables}/film_credits.parquet")
    df = df[df.nomeartista.notna()][["id", "nomeartista"]].drop_duplicates()
    return list(df.itertuples(index=False, name=None))


def test_components_match_union_find(spark, sf0001, data_dir):
    for tables in (sf0001, str(data_dir / "odd")):
        edges = _edges(tables)
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for t, a in edges:
            parent[find(("a", a))] = find(("t", t))
        groups = defaultdict(list)
        for _, a in edges:
            groups[find(("a", a))].append(a)
        want = []
        for members in groups.values():
            members = sorted(set(members))
            want += [(m, members[0], len(members)) for m in members]
        got = analytics.costar_components(spark, tables)
        assert normalize(got.collect()) == normalize(want)


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges = _edges(sf0001)
    nodes = sorted({("t", t) for t, _ in edges} | {("a", a) for _, a in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = defaultdict(list)
    for t, a in edges:
        adj[index[("t", t)]].append(index[("a", a)])
        adj[index[("a", a)]].append(index[("t", t)])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        for u, vs in adj.items():
            new[vs] += 0.85 * r[u] / len(vs)
        if np.max(np.abs(new - r)) < 1e-15:
            break
        r = new
    want = {name: r[index[("a", name)]] for (_, name) in [x for x in nodes if x[0] == "a"]}
    got = {row.nomeartista: row.rank for row in analytics.artist_pagerank(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-4


def test_hops_match_breadth_first_search(spark, sf0001):
    edges = _edges(sf0001)
    by_title, by_artist = defaultdict(set), defaultdict(set)
    for t, a in edges:
        by_title[t].add(a)
        by_artist[a].add(t)
    hops, frontier, seen, level = {}, {"tt00777777"}, {"tt00777777"}, 0
    while frontier:
        level += 1
        artists = {a for t in frontier for a in by_title[t]} - set(hops)
        for a in artists:
            hops[a] = level
        frontier = {t for a in artists for t in by_artist[a]} - seen
        seen |= frontier
    got = analytics.degrees_from_hot_title(spark, sf0001)
    assert normalize(got.collect()) == normalize(hops.items())


def test_near_duplicates_match_brute_force(spark):
    # Made-up overviews: near copies of one text, an exact copy and unrelated texts.
    base = " ".join(f"palavra{i}" for i in range(60)).replace("1", "um").replace("2", "dois")
    base = " ".join(w for w in base.split())
    words = [w.strip("0123456789") + chr(97 + i % 26) * (1 + i % 3) for i, w in enumerate(base.split())]
    text = " ".join(words)
    variants = {
        "tt1": text,
        "tt2": text,
        "tt3": " ".join(words[:-1] + ["outra"]),
        "tt4": " ".join(words[:50]),
        "tt5": " ".join(reversed(words)),
        "tt6": "curto demais",
        "tt7": None,
    }
    df = spark.createDataFrame(list(variants.items()), "k string, t string")
    got = {(r.a, r.b) for r in similarity.similar_pairs(df, "k", "t", 0.8).collect()}
    sets = {k: set(similarity.shingle_hashes(v)) for k, v in variants.items()}
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            want.add((a, b))
    assert got == want and ("tt1", "tt2") in got


def test_estimates_meet_their_bounds(spark, sf001):
    credits = pd.read_parquet(f"{sf001}/film_credits.parquet")
    lines = brute.current_lines(credits)
    genres = defaultdict(set)
    ratings = defaultdict(list)
    for key, line in lines.items():
        gs = {g.strip().lower() for g in (line["genero"] or "").split(",")} - {"", "\\n"}
        r = brute.dot_decimal(line["notamedia"])
        for g in gs:
            genres[g].add(key)
            if r is not None:
                ratings[g].append(r)
    named = credits[credits.nomeartista.notna()]
    for row in analytics.approx_distinct_artists(spark, sf001).collect():
        exact = named[named.id.isin(genres[row.genre])].nomeartista.nunique()
        assert row.titles == len(genres[row.genre])
        assert abs(row.artists - exact) <= 0.05 * exact
    for row in analytics.approx_rating_quantiles(spark, sf001).collect():
        values = sorted(ratings[row.genre])
        n = len(values)
        assert row.rated_titles == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)
    names = credits.personagem[credits.personagem.notna() & ~credits.personagem.isin(["\\N", "NA"])]
    counts = names.value_counts()
    top = analytics.approx_top_characters(spark, sf001).collect()
    assert len(top) == 20
    for row in top:
        assert abs(row.lines - counts[row.personagem]) <= 0.001 * len(names)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = normalize(analytics.sample_titles_by_genre(spark, sf001, 0.01, 7).collect())
    b = normalize(analytics.sample_titles_by_genre(spark, sf001, 0.01, 7).collect())
    assert a == b
    big = analytics.sample_titles_by_genre(spark, sf001, 0.3, 7).groupBy("genre").count().collect()
    sizes = {r.genre: r.titles for r in catalog.genre_rating_summary(spark, sf001).collect()}
    for row in big:
        n = sizes[row.genre]
        assert abs(row["count"] - 0.3 * n) <= 4 * math.sqrt(0.3 * 0.7 * n) + 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_learning_beats_its_targets(spark, data_dir, scale):
    tables = str(data_dir / scale)
    reg = analytics.rating_regression(spark, tables).toPandas()
    examples = analytics._examples(spark, tables).where("rating IS NOT NULL AND NOT held_out").select("rating").toPandas()
    baseline = math.sqrt(((reg.actual - examples.rating.mean()) ** 2).mean())
    rmse = math.sqrt(((reg.actual - reg.predicted) ** 2).mean())
    assert rmse <= 0.8 * baseline
    cls = analytics.romance_classifier(spark, tables).toPandas()
    pos, neg = cls[cls.label].score.values, cls[~cls.label].score.values
    auc = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert auc >= 0.85
    seg = analytics.title_segments(spark, tables)
    assert seg.select("segment").distinct().count() > 1
