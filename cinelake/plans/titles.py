"""Longer views of the movie titles: their history, trends by decade, careers, and
the meaning of the documents' genre codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.functions.parse import distinct_list
from cinelake.operators.documents import flat_documents
from cinelake.operators.latest import current_lines_per_load
from cinelake.operators.titles import decade, title_facts, title_genres
from cinelake.schemas import CREDIT_FIELDS
from cinelake.sinks import parquet_sink_overwrite
from cinelake.sources import parquet_scan, raw_table
from cinelake.workspace import scratch, stored

#: Field of a credit line -> its name in the history.
STATE = {
    "titulopincipal": "tituloPrincipal",
    "anolancamento": "anoLancamento",
    "genero": "genero",
    "notamedia": "notaMedia",
    "numerovotos": "numeroVotos",
}


def genre_trend_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and their mean rating per genre and release decade."""
    dated = title_facts(raw_table(spark, tables_dir, "film_credits")).where("year is not null")
    counted = title_genres(dated).groupBy("genre", decade("year").alias("decade"))
    return counted.agg(F.count(F.lit(1)).alias("titles"), F.avg("rating").alias("avg_rating"))


def artist_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last release year of every artist name, and the decades with a title."""
    credits = raw_table(spark, tables_dir, "film_credits")
    roles = credits.where("nomeartista is not null").select("id", "nomeartista").distinct()
    years = title_facts(credits).select("id", "year")
    return roles.join(years, "id").groupBy("nomeartista").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sort_array(F.collect_set(decade("year"))).alias("active_decades"),
    )


def genre_code_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre name that each numeric genre code most likely stands for.

    A code and a name agree by the titles that have both, as a share of those
    that have at least one of them; the name of the greatest agreement wins.
    """
    docs = flat_documents(raw_table(spark, tables_dir, "envelope_files")).where("imdb_id is not null")
    docs = stored(docs.select(F.col("imdb_id").alias("id"), "genre_ids"), "document-genres")
    credits = raw_table(spark, tables_dir, "film_credits").select("id", "genero").distinct()
    names = credits.join(docs.select("id").distinct(), "id").select("id", F.explode(distinct_list("genero")).alias("genre")).distinct()
    codes = docs.select("id", F.explode("genre_ids").alias("genre_id")).where("genre_id is not null").distinct()
    names, codes = stored(names, "title-genres"), stored(codes.join(credits.select("id").distinct(), "id"), "title-codes")

    with_code = codes.groupBy("genre_id").agg(F.count(F.lit(1)).alias("titles"))
    with_name = names.groupBy("genre").agg(F.count(F.lit(1)).alias("named"))
    both = codes.join(names, "id").groupBy("genre_id", "genre").agg(F.count(F.lit(1)).alias("both"))
    agreement = F.col("both") / (F.col("titles") + F.col("named") - F.col("both"))
    scored = both.join(with_code, "genre_id").join(with_name, "genre").withColumn("agreement", agreement)
    best = scored.groupBy("genre_id").agg(F.min(F.struct((-F.col("agreement")).alias("less"), "genre", "agreement")).alias("best"))
    return with_code.join(best, "genre_id", "left").select("genre_id", "best.genre", "best.agreement", "titles")


def title_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every state of a title with the dates from and to which it held.

    Only lines without an empty field count.  A state is a run of successive
    landings of the title that agree in :data:`STATE`; the last one is open.  The
    table is built from all landings, so a late or repeated one gives the same
    table as one that came in order.
    """
    complete = raw_table(spark, tables_dir, "film_credits").na.drop(subset=CREDIT_FIELDS)
    states = current_lines_per_load(complete, list(STATE)).withColumnsRenamed({"id": "idImdb", **STATE})
    landings = Window.partitionBy("idImdb").orderBy("load_date")
    state = F.struct(*STATE.values())
    begins = states.withColumn("begins", ~state.eqNullSafe(F.lag(state).over(landings))).where("begins")
    history = begins.select("idImdb", *STATE.values(), F.col("load_date").alias("valid_from"), F.lead("load_date").over(landings).alias("valid_to"))
    target = layout.title_history(root or scratch(spark, "title_history"))
    parquet_sink_overwrite(history, target)
    return parquet_scan(spark, target)
