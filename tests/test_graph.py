"""Graph jobs on shapes that need many steps."""

from collections import defaultdict

from cinelake.operators import graph
from cinelake.operators.components import connected_components


def chain(spark, n):
    """Artists a000, a001, ... of whom each shares a title with the next."""
    rows = [(f"t{i:03}", f"a{j:03}") for i in range(n - 1) for j in (i, i + 1)]
    return spark.createDataFrame(rows, "id string, nomeartista string")


def test_a_long_chain_is_one_component(spark):
    alone = spark.createDataFrame([("x", "zoe"), ("y", "yan"), ("y", "zed")], "id string, nomeartista string")
    got = {r.nomeartista: (r.component, r.size) for r in graph.connected_artists(chain(spark, 250).union(alone)).collect()}
    assert len(got) == 253 and all(got[f"a{i:03}"] == ("a000", 250) for i in range(250))
    assert (got["zoe"], got["yan"], got["zed"]) == (("zoe", 1), ("yan", 2), ("yan", 2))


def test_every_hop_of_a_chain_is_counted(spark):
    got = {r.nomeartista: r.hops for r in graph.hops_from_title(chain(spark, 12), "t000").collect()}
    assert got == {f"a{i:03}": max(1, i) for i in range(12)}


def test_components_ignore_direction_repeats_and_loops(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (3, 2), (5, 5), (7, 6), (None, 1)], "a long, b long")
    for few in (0, 10_000):
        got = {r.node: r.component for r in connected_components(links, few=few).collect()}
        assert set(got) == {1, 2, 3, 6, 7} and got[1] == got[2] == got[3] != got[6] == got[7]
    assert connected_components(links.limit(0)).count() == 0


def test_contraction_follows_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    got = {r.node: r.component for r in connected_components(links, few=20).collect()}
    assert set(got) == set(range(301)) and len(set(got.values())) == 1


def test_pagerank_settles_in_few_rounds(spark, monkeypatch):
    """A well-known title among small ones: ranks spread slowly when only passed on."""
    links = [("hit", f"a{i:03}") for i in range(200)] + [(f"t{i:03}", f"a{j:03}") for i in range(199) for j in (i, i + 1)]
    cuts = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df, cut=graph.cut_lineage: cuts.append(1) or cut(df))
    got = {(r.kind, r.node): r.rank for r in graph.pagerank(spark.createDataFrame(links, "id string, nomeartista string")).collect()}
    assert len(cuts) < 10

    beside = defaultdict(list)
    for title, artist in links:
        beside["title", title].append(("artist", artist))
        beside["artist", artist].append(("title", title))
    want = dict.fromkeys(beside, 1 / len(beside))
    for _ in range(200):
        want = {node: 0.15 / len(beside) + 0.85 * sum(want[other] / len(beside[other]) for other in beside[node]) for node in beside}
    assert set(got) == set(want)
    assert max(abs(got[node] / want[node] - 1) for node in want) < 1e-5
