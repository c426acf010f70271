"""Graph operators on the title-artist credit graph, written as iterated
DataFrame joins and aggregates.

Each iteration's result is checkpointed to the shared checkpoint folder, so
the plan stays short and a lost executor costs one iteration, not the whole
history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.components import connected_components
from cinelake.operators.enrich import assign_positions
from cinelake.workspace import cut_lineage, stored


def credit_edges(credits: DataFrame) -> DataFrame:
    """Distinct ``(id, nomeartista)`` links, artists being non-NULL names."""
    return credits.where(F.col("nomeartista").isNotNull()).select("id", "nomeartista").distinct()


def connected_artists(edges: DataFrame) -> DataFrame:
    """Label every artist with the smallest artist name reachable through
    shared titles: ``nomeartista, component, size``.

    Artists are numbered once.  Each title links its artists to the first of
    them, so a title adds one link per artist and not one per pair.
    """
    edges = stored(edges, "credit-links")
    artists = stored(assign_positions(edges.select("nomeartista").distinct(), "nomeartista"), "numbered-artists")
    placed = edges.join(artists, "nomeartista").select("id", "position")
    first = placed.groupBy("id").agg(F.min("position").alias("first"))
    groups = connected_components(placed.join(first, "id"), "position", "first").withColumnsRenamed({"node": "position", "component": "_group"})
    grouped = artists.join(groups, "position", "left").select("nomeartista", F.coalesce("_group", "position").alias("_group"))
    named = grouped.groupBy("_group").agg(F.min("nomeartista").alias("component"), F.count(F.lit(1)).alias("size"))
    return grouped.join(named, "_group").select("nomeartista", "component", "size")


def _numbered(edges: DataFrame, column: str, end: str) -> DataFrame:
    """The distinct values of ``column`` as ``node``, each with a number ``end`` and its count of links."""
    counted = edges.groupBy(F.col(column).alias("node")).agg(F.count(F.lit(1)).alias(f"{end}_links"))
    return stored(counted.withColumn(end, F.monotonically_increasing_id()), f"numbered-{end}s")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, cut_every: int = 4) -> DataFrame:
    """PageRank on the undirected bipartite graph of ``edges``.

    Nodes are the titles and artists that have at least one link, so every
    node has a neighbour and the ranks keep summing to 1.  Returns ``kind``
    ('title' or 'artist'), ``node`` and ``rank``.

    Only the artists' ranks are iterated; each round passes them on to the
    titles and back.  Such a round shrinks every error by a factor between 0
    and the squared damping, so Chebyshev's weights for that range reach the
    fixed point in about a third of the rounds.  It ends when one more plain
    round changes no rank by more than ``tolerance`` of it.

    Nodes are numbered once and the links are kept dealt out by either end, so
    that a round shuffles no more than a number and a share per link and way.
    """
    edges = stored(edges, "credit-links")
    titles, artists = _numbered(edges, "id", "title"), _numbered(edges, "nomeartista", "artist")
    n, n_links = titles.count() + artists.count(), edges.count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "kind string, node string, rank double")
    placed = edges.join(titles, edges["id"].eqNullSafe(titles["node"])).drop("node")
    placed = placed.join(artists, placed["nomeartista"].eqNullSafe(artists["node"]))
    links = stored(placed.select("title", "title_links", "artist", "artist_links"), "numbered-links")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_title, by_artist = [links.repartition(parts, end).sortWithinPartitions(end).persist() for end in ("title", "artist")]
    base = (1.0 - damping) / n

    def passed_on(ranks: DataFrame, links: DataFrame, giver: str, taker: str) -> DataFrame:
        # Both lie dealt out by the giver already, so merging them moves nothing.
        shares = links.join(ranks.hint("merge"), giver).select(taker, (F.col("rank") / F.col(f"{giver}_links")).alias("share"))
        return shares.groupBy(taker).agg((F.lit(base) + F.lit(damping) * F.sum("share")).alias("rank"))

    # A node's rank grows with its links: a close first guess.
    guess = F.lit(base) + F.lit(damping / (2 * n_links)) * F.col("artist_links")
    ranks = artists.select("artist", guess.alias("rank"), guess.alias("earlier"))
    spread = damping**2 / (2 - damping**2)
    weight, kept = 1.0, []
    for done in count():
        if done % cut_every == 0:
            ranks = cut_lineage(ranks).repartition(parts, "artist").persist()
            kept.append(ranks)
        back = passed_on(passed_on(ranks, by_artist, "artist", "title"), by_title, "title", "artist")
        ranks = ranks.join(back.withColumnRenamed("rank", "next").hint("merge"), "artist").persist()
        change = ranks.agg(F.max(F.abs(F.col("next") - F.col("rank")) / F.col("next"))).first()[0]
        while kept:
            kept.pop().unpersist()
        kept.append(ranks)
        if change < tolerance:
            break
        if done:
            weight = 1 / (1 - spread**2 * weight / (2 if done == 1 else 4))
        moved = F.lit(1 + spread) * (F.col("next") - F.col("rank")) + F.col("rank") - F.col("earlier")
        ranks = ranks.select("artist", (F.lit(weight) * moved + F.col("earlier")).alias("rank"), F.col("rank").alias("earlier"))
    ranks = cut_lineage(ranks.select("artist", F.col("next").alias("rank")))
    kept.pop().unpersist()
    by_title.unpersist()
    by_artist.unpersist()
    of_titles = titles.join(passed_on(ranks, links, "artist", "title"), "title").select(F.lit("title").alias("kind"), "node", "rank")
    return of_titles.unionByName(artists.join(ranks, "artist").select(F.lit("artist").alias("kind"), "node", "rank"))


def hops_from_title(edges: DataFrame, start: str) -> DataFrame:
    """Breadth-first distance of each artist from title ``start``: the fewest
    titles on a path (artists of ``start`` have 1).  Returns ``nomeartista, hops``."""
    edges = cut_lineage(edges)
    spark = edges.sparkSession
    frontier_titles = spark.createDataFrame([(start,)], "id string")
    seen_titles = frontier_titles
    found = spark.createDataFrame([], "nomeartista string, hops int")
    for hop in count(1):
        reached = edges.join(frontier_titles, "id").select("nomeartista").distinct()
        new_artists = cut_lineage(reached.join(found, "nomeartista", "left_anti").withColumn("hops", F.lit(hop)))
        if new_artists.isEmpty():
            break
        found = cut_lineage(found.unionByName(new_artists))
        next_titles = edges.join(new_artists.select("nomeartista"), "nomeartista").select("id").distinct()
        frontier_titles = cut_lineage(next_titles.join(seen_titles, "id", "left_anti"))
        seen_titles = cut_lineage(seen_titles.unionByName(frontier_titles))
    return found
