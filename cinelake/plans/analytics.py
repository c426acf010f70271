"""Estimates, samples, near-duplicates, network analysis and learning over
the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import graph, learn, similarity
from cinelake.operators.documents import chosen_documents
from cinelake.operators.titles import title_facts, title_genres
from cinelake.schemas import NA_MARKER, NULL_MARKER
from cinelake.sources import raw_table


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "film_credits")


# -- estimates and samples --------------------------------------------------------


def approx_distinct_artists(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact titles and estimated distinct artists per genre.

    The estimate is a HyperLogLog++ sketch merged map-side, so neither the
    artist names nor their distinct set is shuffled; ``rsd`` 0.01 keeps
    estimates well within 5% of the exact count.
    """
    credits = _credits(spark, tables_dir)
    tg = title_genres(title_facts(credits)).select("id", "genre")
    titles = tg.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    names = credits.where(F.col("nomeartista").isNotNull()).select("id", "nomeartista")
    artists = names.join(tg, "id").groupBy("genre").agg(F.approx_count_distinct("nomeartista", rsd).alias("artists"))
    return titles.join(artists, "genre", "left").select(
        "genre", "titles", F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists")
    )


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of title ratings per genre
    (Greenwald-Khanna summaries merged across tasks)."""
    tg = title_genres(title_facts(_credits(spark, tables_dir))).where(F.col("rating").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    out = tg.groupBy("genre").agg(F.count(F.lit(1)).alias("rated_titles"), q.alias("q"))
    return out.select("genre", "rated_titles", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_characters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent character names over all lines.

    Counts are combined map-side and the top ``k`` is kept per task before
    the final merge, so the counts returned are exact.
    """
    c = F.col("personagem")
    names = _credits(spark, tables_dir).where(c.isNotNull() & (c != NULL_MARKER) & (c != NA_MARKER))
    counts = names.groupBy("personagem").agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.desc("lines"), F.asc("personagem")).limit(k)


def sample_titles_by_genre(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """An independent ``fraction`` sample of the (genre, title) pairs.

    Each pair is kept when a seeded hash of it falls below ``fraction``, so
    the sample is reproducible for a seed and independent of partitioning.
    """
    tg = title_genres(title_facts(_credits(spark, tables_dir))).select("genre", "id")
    u = F.pmod(F.xxhash64(F.lit(seed), "genre", "id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return tg.where(u < fraction)


# -- near-duplicates -----------------------------------------------------------------


def near_duplicate_overviews(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of titles whose current documents' overviews are near-duplicates
    (Jaccard similarity of 3-word shingles at least ``threshold``)."""
    docs = chosen_documents(raw_table(spark, tables_dir, "envelope_files"), ["overview"])
    pairs = similarity.similar_pairs(docs, "imdb_id", "overview", threshold)
    return pairs.select(F.col("a").alias("imdb_a"), F.col("b").alias("imdb_b"))


# -- network ----------------------------------------------------------------------------


def costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of artists connected through shared titles."""
    return graph.connected_artists(graph.credit_edges(_credits(spark, tables_dir)))


def artist_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every artist in the title-artist credit graph."""
    ranks = graph.pagerank(graph.credit_edges(_credits(spark, tables_dir)))
    return ranks.where(F.col("kind") == "artist").select(F.col("node").alias("nomeartista"), "rank")


def degrees_from_hot_title(spark: SparkSession, tables_dir: str, start: str = "tt00777777") -> DataFrame:
    """Each artist's distance in titles from the start title."""
    return graph.hops_from_title(graph.credit_edges(_credits(spark, tables_dir)), start)


# -- learning ----------------------------------------------------------------------------


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with a current document, with that document's features."""
    facts = title_facts(_credits(spark, tables_dir))
    docs = chosen_documents(
        raw_table(spark, tables_dir, "envelope_files"),
        ["vote_average", "vote_count", "popularity", "release_date", "genre_ids", "original_language"],
    )
    joined = facts.join(docs.withColumnRenamed("imdb_id", "id"), "id")
    return learn.document_features(joined).withColumn("held_out", F.col("id").endswith("0"))


def rating_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict held-out titles' credit-line rating from their documents."""
    examples = _examples(spark, tables_dir).where(F.col("rating").isNotNull()).withColumn("label", F.col("rating"))
    model = learn.fit_rating_regression(examples.where(~F.col("held_out")))
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select(F.col("id").alias("idImdb"), F.col("rating").alias("actual"), F.col("prediction").alias("predicted"))


def romance_classifier(spark: SparkSession, tables_dir: str, genre: str = "romance") -> DataFrame:
    """Score held-out titles for whether their credit lines tag them with ``genre``."""
    examples = _examples(spark, tables_dir).where(F.col("genero").isNotNull() & (F.col("genero") != NULL_MARKER))
    examples = examples.withColumn("is_genre", F.array_contains("genres", genre)).withColumn(
        "label", F.col("is_genre").cast("double")
    )
    model = learn.fit_genre_classifier(examples.where(~F.col("held_out")))
    scored = model.transform(examples.where(F.col("held_out")))
    return scored.select(F.col("id").alias("idImdb"), F.col("is_genre").alias("label"), learn.positive_probability(scored).alias("score"))


def title_segments(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """K-means segments of titles by votes, rating, runtime and release year."""
    return learn.segment_titles(title_facts(_credits(spark, tables_dir)), k)
