"""The processed zone: the star schema over trusted credit lines and movie
documents, and the wide table written from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import layout
from cinelake.operators import model
from cinelake.operators.documents import chosen_documents, flat_documents
from cinelake.operators.latest import current_lines
from cinelake.schemas import CREDIT_FIELDS
from cinelake.sinks import parquet_sink_strict
from cinelake.sources import parquet_scan, raw_table
from cinelake.workspace import scratch
from pyspark.sql import functions as F


def imdb_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title from the trusted credit lines: the current line among
    lines with no empty field."""
    credits = raw_table(spark, tables_dir, "film_credits")
    current = current_lines(credits, complete_only=True, payload=CREDIT_FIELDS[1:])
    return model.imdb_side(current)


def tmdb_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title key from the raw JSON zone: its current document."""
    return model.tmdb_side(chosen_documents(raw_table(spark, tables_dir, "envelope_files")))


def fact_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table: both sources' ratings and vote counts per title known to both."""
    return model.fact_movies(imdb_titles(spark, tables_dir), tmdb_titles(spark, tables_dir))


def dim_imdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit-line dimension: release year, genre text and title per title key."""
    return model.dim_imdb(imdb_titles(spark, tables_dir))


def dim_tmdb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document dimension: genres, language and release date per document id,
    over every document (those without a title key included)."""
    docs = flat_documents(raw_table(spark, tables_dir, "envelope_files")).select(
        F.col("id").alias("idTmdb"),
        F.col("genre_ids").alias("generos"),
        F.col("original_language").alias("originalLanguage"),
        F.col("release_date").alias("releaseDate"),
        F.col("vote_count").alias("voteCount"),
        "popularity",
        "load_date",
        "file_path",
    )
    return model.dim_tmdb(docs)


def build_wide_table(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Build the star schema, write the wide table under ``root`` (failing if
    it exists) and return it read back from the processed zone."""
    result = model.wide_result(spark, imdb_titles(spark, tables_dir), tmdb_titles(spark, tables_dir))
    target = layout.processed_wide(root)
    parquet_sink_strict(result, target)
    return parquet_scan(spark, target)


def star_wide_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table of titles known to both sources, written to a fresh lake root."""
    return build_wide_table(spark, tables_dir, scratch(spark, "star"))
