"""The processed zone's star schema: one fact and two dimensions.

``FatoFilmes`` holds both sources' ratings and vote counts for each title
known to both; ``DimensaoImdb`` describes a title as the credit lines do and
``DimensaoTmdb`` as its movie document does.  The wide result is derived from
the three views by SQL, so Catalyst plans the joins.  The two ``id`` columns
are different keys (text title key, integer document id) and are never joined
to each other; titles are matched on the document's ``imdb_id``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.parse import dot_decimal, whole_number
from cinelake.operators.latest import pick_max
from cinelake.workspace import stored


def imdb_side(current: DataFrame) -> DataFrame:
    """Title attributes of the current lines (one row per title key)."""
    return current.select(
        F.col("id").alias("idImdb"),
        dot_decimal("notamedia").alias("notaMedia"),
        whole_number("numerovotos").alias("numeroVotos"),
        F.col("anolancamento").alias("anoLancamento"),
        F.col("genero"),
        F.col("titulopincipal").alias("tituloPrincipal"),
    )


def tmdb_side(documents: DataFrame) -> DataFrame:
    """Document attributes of the chosen documents (one row per title key)."""
    return documents.select(
        F.col("imdb_id").alias("idImdb"),
        F.col("id").alias("idTmdb"),
        F.col("popularity"),
        F.col("vote_average").alias("voteAverage"),
        F.col("vote_count").alias("voteCount"),
        F.col("genre_ids").alias("generos"),
        F.col("original_language").alias("originalLanguage"),
        F.col("release_date").alias("releaseDate"),
        F.col("load_date"),
        F.col("file_path"),
    )


def fact_movies(imdb: DataFrame, tmdb: DataFrame) -> DataFrame:
    """``FatoFilmes``: both sources' ratings and votes per title known to both."""
    return imdb.select("idImdb", "notaMedia", "numeroVotos").join(
        tmdb.select("idImdb", "idTmdb", "popularity", "voteAverage", "voteCount"), "idImdb", "inner"
    ).select("idImdb", "idTmdb", "notaMedia", "numeroVotos", "popularity", "voteAverage", "voteCount")


def dim_imdb(imdb: DataFrame) -> DataFrame:
    """``DimensaoImdb``: release year, genre text and primary title per title key."""
    return imdb.select("idImdb", "anoLancamento", "genero", "tituloPrincipal")


def dim_tmdb(tmdb: DataFrame) -> DataFrame:
    """``DimensaoTmdb``: one row per document id, its current version winning."""
    docs = tmdb.where(F.col("idTmdb").isNotNull())
    picked = pick_max(
        docs,
        ["idTmdb"],
        ["load_date", "voteCount", "popularity", "file_path"],
        ["generos", "originalLanguage", "releaseDate"],
    )
    return picked.select("idTmdb", "generos", "originalLanguage", "releaseDate")


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register (or replace) session views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# The wide result: every fact row with its two dimensions, 13 columns.
WIDE_RESULT_SQL = """
SELECT
    f.idImdb,
    f.idTmdb,
    f.notaMedia,
    f.numeroVotos,
    f.popularity,
    f.voteAverage,
    f.voteCount,
    t.generos AS genres,
    t.originalLanguage,
    t.releaseDate,
    i.anoLancamento,
    i.genero,
    i.tituloPrincipal
FROM FatoFilmes f
JOIN DimensaoTmdb t ON f.idImdb = t.idImdb
JOIN DimensaoImdb i ON f.idImdb = i.idImdb
"""


def wide_result(spark: SparkSession, imdb: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Build the three tables, expose them as views and derive the wide result by SQL.

    The document dimension keeps the title key here and is joined on it: titles
    may share a document id or have none.  Both sides are written once, since
    the fact table and a dimension read each of them.
    """
    imdb, tmdb = stored(imdb, "star-titles"), stored(tmdb, "star-documents")
    views = {
        "FatoFilmes": fact_movies(imdb, tmdb),
        "DimensaoTmdb": tmdb.select("idImdb", "idTmdb", "generos", "originalLanguage", "releaseDate"),
        "DimensaoImdb": dim_imdb(imdb),
    }
    return sql_over_views(spark, views, WIDE_RESULT_SQL)
