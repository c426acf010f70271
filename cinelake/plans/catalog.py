"""Catalogue reports over the movie and series credit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.parse import split_list, trim_space, whole_number
from cinelake.operators.latest import ASC, DESC, current_lines, current_lines_per_load, pick_one
from cinelake.operators.titles import decade, title_facts, title_genres
from cinelake.functions.parse import dot_decimal
from cinelake.schemas import CREDIT_FIELDS, NA_MARKER, NULL_MARKER, TITLE_LEVEL_FIELDS
from cinelake.sources import raw_table
from cinelake.workspace import stored


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "film_credits")


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "series_credits")


# -- per genre ------------------------------------------------------------------


def runtime_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime per genre over the current lines (titles with a runtime only)."""
    tg = title_genres(title_facts(_credits(spark, tables_dir))).where(F.col("runtime").isNotNull())
    return tg.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
        F.avg("runtime").alias("avg_runtime"),
    )


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, ratings and votes per genre over the current lines."""
    tg = title_genres(title_facts(_credits(spark, tables_dir)))
    return tg.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("rating").alias("rated_titles"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def top_titles_per_genre(spark: SparkSession, tables_dir: str, k: int = 10, min_votes: int = 1000) -> DataFrame:
    """The ``k`` best-rated titles with at least ``min_votes`` votes in every genre.

    The rank filter lets Spark keep only the top rows of each genre before the
    shuffle, so a very large genre never reaches one task whole.
    """
    facts = title_facts(_credits(spark, tables_dir)).where(F.col("rating").isNotNull() & (F.col("votes") >= min_votes))
    tg = title_genres(facts)
    w = Window.partitionBy("genre").orderBy(F.desc("rating"), F.desc("votes"), F.asc("id"))
    ranked = tg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre", F.col("rank").cast("int"), "id", "rating", "votes")


def genre_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many titles carry each unordered pair of different genres."""
    facts = title_facts(_credits(spark, tables_dir)).select("id", "genres")
    a = facts.select("id", "genres", F.explode("genres").alias("genre_a"))
    pairs = a.select("id", "genre_a", F.explode("genres").alias("genre_b")).where(F.col("genre_a") < F.col("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("titles"))


# -- per title ------------------------------------------------------------------


def yearly_release_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, mean rating and mean runtime per release year."""
    facts = title_facts(_credits(spark, tables_dir)).where(F.col("year").isNotNull())
    return facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("rating").alias("avg_rating"), F.avg("runtime").alias("avg_runtime")
    )


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n (Spark keeps a
    top-``n`` per task, so only ``n`` rows per task are shuffled)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_titles_by_votes(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most voted titles with their current rating."""
    facts = title_facts(_credits(spark, tables_dir)).where(F.col("votes").isNotNull())
    top = _ranked_top(facts, [F.desc("votes"), F.asc("id")], n)
    return top.select("rank", "id", "titulopincipal", "votes", "rating")


def weighted_rating_rank(spark: SparkSession, tables_dir: str, n: int = 250, m: int = 1000) -> DataFrame:
    """The ``n`` best titles by vote-weighted rating ``v/(v+m)*R + m/(v+m)*C``,
    where ``C`` is the mean rating over all rated, voted titles."""
    facts = title_facts(_credits(spark, tables_dir)).where(F.col("rating").isNotNull() & F.col("votes").isNotNull())
    mean_rating = facts.agg(F.avg("rating")).first()[0]
    if mean_rating is None:
        mean_rating = 0.0
    v, r = F.col("votes"), F.col("rating")
    wr = v / (v + F.lit(m)) * r + F.lit(m) / (v + F.lit(m)) * F.lit(float(mean_rating))
    scored = facts.withColumn("wr", wr)
    top = _ranked_top(scored, [F.desc("wr"), F.desc("votes"), F.asc("id")], n)
    return top.select("rank", "id", "rating", "votes", "wr")


def rating_change_between_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a title's rating or vote count from one landing to its next."""
    per_load = current_lines_per_load(_credits(spark, tables_dir), payload=["notamedia", "numerovotos"])
    parsed = per_load.select(
        "id", "load_date", dot_decimal("notamedia").alias("rating"), whole_number("numerovotos").alias("votes")
    )
    w = Window.partitionBy("id").orderBy("load_date")
    steps = parsed.select(
        "id",
        F.lag("load_date").over(w).alias("from_date"),
        F.col("load_date").alias("to_date"),
        F.lag("rating").over(w).alias("old_rating"),
        F.col("rating").alias("new_rating"),
        F.lag("votes").over(w).alias("old_votes"),
        F.col("votes").alias("new_votes"),
    )
    changed = ~F.col("old_rating").eqNullSafe(F.col("new_rating")) | ~F.col("old_votes").eqNullSafe(F.col("new_votes"))
    return steps.where(F.col("from_date").isNotNull() & changed)


def conflicting_title_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose lines in one landing disagree on a title-level field
    (NULL counts as a value)."""
    credits = _credits(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in TITLE_LEVEL_FIELDS:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.count(c).alias(f"{c}_n")]
    grouped = credits.groupBy("id", "load_date").agg(*aggs)

    def disagrees(c: str):
        n = F.col(f"{c}_n")
        return (F.col(f"{c}_min") != F.col(f"{c}_max")) | ((n > 0) & (n < F.col("lines")))

    fields = F.filter(F.array(*[F.when(disagrees(c), F.lit(c)) for c in TITLE_LEVEL_FIELDS]), lambda x: x.isNotNull())
    return grouped.select("id", "load_date", fields.alias("fields"), "lines").where(F.size("fields") > 0)


def series_run_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end year of each series, whether it still runs and how many years it ran."""
    current = current_lines(_series(spark, tables_dir), payload=["titulopincipal", "anolancamento", "anotermino"])
    start = whole_number("anolancamento", "int")
    end = whole_number("anotermino", "int")
    return current.select(
        "id",
        "titulopincipal",
        start.alias("start_year"),
        end.alias("end_year"),
        F.coalesce(F.col("anotermino") == F.lit(NULL_MARKER), F.lit(False)).alias("ongoing"),
        (end - start + 1).cast("int").alias("years"),
    )


# -- per artist -------------------------------------------------------------------


def _artist_titles(credits: DataFrame) -> DataFrame:
    return credits.where(F.col("nomeartista").isNotNull()).select("nomeartista", "id").distinct()


def artist_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist name: credited titles, first and last release year, mean rating."""
    credits = _credits(spark, tables_dir)
    facts = title_facts(credits).select("id", "year", "rating")
    joined = _artist_titles(credits).join(facts, "id", "left")
    return joined.groupBy("nomeartista").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg("rating").alias("avg_rating"),
    )


def artist_gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of actresses among credited performers, per release decade."""
    credits = _credits(spark, tables_dir)
    performers = (
        credits.where(F.col("nomeartista").isNotNull() & F.col("generoartista").isin("actor", "actress"))
        .select("id", "nomeartista", "generoartista")
        .distinct()
    )
    decades = title_facts(credits).where(F.col("year").isNotNull()).select("id", decade("year").alias("decade"))
    joined = performers.join(decades, "id")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count(F.when(F.col("generoartista") == "actress", 1)).alias("actresses"),
    ).withColumn("actress_share", F.col("actresses") / F.col("credits"))


def artist_age_at_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performers' ages at their titles' release, per release decade and gender."""
    credits = _credits(spark, tables_dir)
    performers = (
        credits.where(F.col("nomeartista").isNotNull() & F.col("generoartista").isNotNull())
        .select("id", "nomeartista", "generoartista", "anonascimento")
        .distinct()
        .withColumn("birth", whole_number("anonascimento", "int"))
    )
    years = title_facts(credits).select("id", "year")
    aged = performers.join(years, "id").withColumn("age", F.col("year") - F.col("birth"))
    aged = aged.where(F.col("age").isNotNull() & (F.col("age") >= 0))
    return aged.groupBy(decade("year").alias("decade"), "generoartista").agg(
        F.count(F.lit(1)).alias("credits"),
        F.avg("age").alias("avg_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def costar_pairs(spark: SparkSession, tables_dir: str, min_shared: int = 2, max_cast: int = 500) -> DataFrame:
    """Pairs of artists credited together on at least ``min_shared`` titles,
    ignoring titles whose cast exceeds ``max_cast`` artists (so no title
    emits more than ``max_cast``² / 2 pairs)."""
    cast = stored(_artist_titles(_credits(spark, tables_dir)), "casts")
    sizes = cast.groupBy("id").agg(F.count(F.lit(1)).alias("cast_size"))
    # Few titles, written so that Spark knows their size: their artists leave without a shuffle.
    large = stored(sizes.where(F.col("cast_size") > max_cast).select("id"), "large-casts")
    kept = cast.join(large, "id", "left_anti")
    a = kept.select("id", F.col("nomeartista").alias("artist_a"))
    b = kept.select("id", F.col("nomeartista").alias("artist_b"))
    pairs = a.join(b, "id").where(F.col("artist_a") < F.col("artist_b"))
    counted = pairs.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("shared_titles"))
    return counted.where(F.col("shared_titles") >= min_shared)


def profession_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct artist names per profession (any line, any date)."""
    credits = _credits(spark, tables_dir).where(F.col("nomeartista").isNotNull())
    pairs = credits.select("nomeartista", F.explode(split_list("profissao")).alias("profession")).distinct()
    return pairs.groupBy("profession").agg(F.count(F.lit(1)).alias("artists"))


def known_for_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's best-known title references resolved to movie or series
    titles; a reference to neither has NULL ``kind``."""
    credits = _credits(spark, tables_dir)
    refs = (
        credits.where(F.col("nomeartista").isNotNull())
        .select("nomeartista", F.explode(split_list("titulosmaisconhecidos", lower=False)).alias("ref"))
        .distinct()
    )
    movies = credits.select(F.col("id").alias("ref")).distinct().withColumn("_movie", F.lit(True))
    series = _series(spark, tables_dir).select(F.col("id").alias("ref")).distinct().withColumn("_series", F.lit(True))
    joined = refs.join(movies, "ref", "left").join(series, "ref", "left")
    kind = F.when(F.col("_movie"), "movie").when(F.col("_series"), "series")
    return joined.select("nomeartista", "ref", kind.alias("kind"))


def dim_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An artist dimension keyed by name: gender, birth and death year and
    professions from the name's latest line, and its number of titles."""
    credits = _credits(spark, tables_dir).where(F.col("nomeartista").isNotNull())
    order = [("load_date", DESC), ("landed_at", DESC), ("id", ASC), ("personagem", ASC)]
    latest = pick_one(credits, ["nomeartista"], order, ["generoartista", "anonascimento", "anofalecimento", "profissao"])
    titles = credits.groupBy("nomeartista").agg(F.count_distinct("id").alias("titles"))

    def digits(c):
        return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int"))

    return latest.join(titles, "nomeartista").select(
        "nomeartista",
        "generoartista",
        digits("anonascimento").alias("birth_year"),
        digits("anofalecimento").alias("death_year"),
        "profissao",
        "titles",
    )


# -- per landing ------------------------------------------------------------------


def new_titles_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie landing: titles, titles first seen, titles whose latest landing
    it is, and titles landed again."""
    credits = _credits(spark, tables_dir)
    per_title_date = credits.select("id", "load_date").distinct()
    span = credits.groupBy("id").agg(F.min("load_date").alias("_first"), F.max("load_date").alias("_last"))
    joined = per_title_date.join(span, "id")
    out = joined.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count(F.when(F.col("load_date") == F.col("_first"), 1)).alias("first_seen"),
        F.count(F.when(F.col("load_date") == F.col("_last"), 1)).alias("latest_here"),
    )
    return out.withColumn("relanded", F.col("titles") - F.col("first_seen"))


def _load_summary(df: DataFrame, source: str) -> DataFrame:
    lines = df.groupBy("load_date").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("titles"))
    distinct_rows = df.distinct().groupBy("load_date").agg(F.count(F.lit(1)).alias("_distinct"))
    first = df.groupBy("id").agg(F.min("load_date").alias("load_date")).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("new_titles")
    )
    return (
        lines.join(distinct_rows, "load_date")
        .join(first, "load_date", "left")
        .select(
            F.lit(source).alias("source"),
            "load_date",
            "lines",
            "titles",
            (F.col("lines") - F.col("_distinct")).alias("repeated_lines"),
            F.coalesce("new_titles", F.lit(0)).cast("bigint").alias("new_titles"),
        )
    )


def daily_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and landing: lines, distinct titles, repeated lines and new titles."""
    return _load_summary(_credits(spark, tables_dir), "film_credits").unionByName(
        _load_summary(_series(spark, tables_dir), "series_credits")
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV column: rows, NULLs, ``\\N`` markers, ``NA`` markers and blank text.

    One pass computes every count as a single aggregate row, which is then
    turned into one row per column.
    """
    credits = _credits(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CREDIT_FIELDS:
        col = F.col(c)
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(col == F.lit(NULL_MARKER), 1)).alias(f"{c}__bsn"),
            F.count(F.when(col == F.lit(NA_MARKER), 1)).alias(f"{c}__na"),
            F.count(F.when(trim_space(col) == "", 1)).alias(f"{c}__blank"),
        ]
    one = credits.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__bsn").alias("bsn"),
                F.col(f"{c}__na").alias("na"),
                F.col(f"{c}__blank").alias("blank"),
            )
            for c in CREDIT_FIELDS
        ]
    )
    return one.select("rows", F.inline(per_column)).select("column_name", "rows", "nulls", "bsn", "na", "blank")


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Any ``n`` rows of the movie lines with their full schema, for inspection."""
    return _credits(spark, tables_dir).limit(n)
