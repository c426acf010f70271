"""Reports over the movie documents of the raw JSON zone, alone or matched
with the credit lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import layout
from cinelake.functions.json import envelope_documents, is_json_object
from cinelake.functions.paths import load_date_from_path
from cinelake.functions.text import canonical_json, letter_words, normalize_title
from cinelake.operators.documents import chosen_documents, envelope_docs, flat_documents, is_json_path, parse_envelopes
from cinelake.operators.titles import title_facts
from cinelake.plans.incremental import ingest_new_files
from cinelake.schemas import DOCUMENT_FIELDS
from cinelake.sinks.files import write_text_files
from cinelake.sources import raw_table
from cinelake.workspace import scratch


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "envelope_files")


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "film_credits")


def popularity_rank_by_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular current documents of each original language."""
    docs = chosen_documents(_files(spark, tables_dir), ["original_language", "title", "popularity"])
    docs = docs.where(F.col("popularity").isNotNull() & F.col("original_language").isNotNull())
    w = Window.partitionBy("original_language").orderBy(F.desc("popularity"), F.asc("imdb_id"))
    ranked = docs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("original_language", F.col("rank").cast("int"), "imdb_id", "title", "popularity")


def language_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, popularity and mean vote per original language of current documents."""
    docs = chosen_documents(_files(spark, tables_dir), ["original_language", "popularity", "vote_average"])
    return docs.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("popularity").alias("avg_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.avg("vote_average").alias("avg_vote_average"),
    )


def tmdb_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, mean vote and mean popularity per genre code of current documents."""
    docs = chosen_documents(_files(spark, tables_dir), ["genre_ids", "vote_average", "popularity"])
    codes = docs.select("imdb_id", "vote_average", "popularity", F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
    return codes.where(F.col("genre_id").isNotNull()).groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("vote_average").alias("avg_vote_average"),
        F.avg("popularity").alias("avg_popularity"),
    )


def overview_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of current documents' overviews: documents containing it and occurrences."""
    docs = chosen_documents(_files(spark, tables_dir), ["overview"])
    terms = docs.select("imdb_id", F.explode(letter_words("overview")).alias("term"))
    per_doc = terms.groupBy("imdb_id", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences"))


def _raw_documents(files: DataFrame) -> DataFrame:
    """Every document as JSON text with its file, load date and title key."""
    docs = envelope_docs(files, T.StringType())
    key = F.from_json("doc", "imdb_id string")["imdb_id"]
    return docs.withColumn("imdb_id", key)


def duplicate_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys whose document appears more than once, with copies, files,
    distinct versions (as JSON values) and the first and last load date."""
    docs = _raw_documents(_files(spark, tables_dir)).where(F.col("imdb_id").isNotNull())
    counts = docs.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    repeated = docs.join(counts.select("imdb_id"), "imdb_id", "left_semi")
    report = repeated.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_path").alias("files"),
        F.count_distinct(canonical_json("doc")).alias("versions"),
        F.min("load_date").alias("first_date"),
        F.max("load_date").alias("last_date"),
    )
    return report


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level document fields that are undeclared (``extra``) or absent from
    some documents (``missing``), with how many documents each concerns."""
    docs = _raw_documents(_files(spark, tables_dir))
    keyed = docs.select(F.json_object_keys("doc").alias("keys"))
    total = keyed.count()
    present = keyed.select(F.explode(F.array_distinct("keys")).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("n")
    )
    declared = F.col("field").isin(DOCUMENT_FIELDS)
    extra = present.where(~declared).select("field", F.lit("extra").alias("kind"), F.col("n").alias("documents"))
    names = spark.createDataFrame([(f,) for f in DOCUMENT_FIELDS], "field string")
    missing = (
        names.join(present, "field", "left")
        .select("field", F.lit("missing").alias("kind"), (F.lit(total) - F.coalesce("n", F.lit(0))).alias("documents"))
        .where(F.col("documents") > 0)
    )
    return extra.unionByName(missing)


def _normalized_credit_titles(credits: DataFrame) -> DataFrame:
    """Distinct ``(id, normalised title, release year text)`` over both title columns."""
    both = credits.select("id", F.col("titulopincipal").alias("t"), "anolancamento").unionByName(
        credits.select("id", F.col("titulooriginal").alias("t"), "anolancamento")
    )
    both = both.where(F.col("t").isNotNull() & F.col("anolancamento").isNotNull()).distinct()
    texts = both.select("t").distinct().withColumn("norm", normalize_title("t"))
    return both.join(texts, "t").select("id", "norm", F.col("anolancamento").alias("year"))


def title_normalized_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the title key of documents that lack it by normalised title and
    release year; the key is given only when exactly one title qualifies."""
    docs = flat_documents(_files(spark, tables_dir)).where(F.col("imdb_id").isNull() & F.col("id").isNotNull())
    wanted = docs.select("id", "title", "original_title", F.substring("release_date", 1, 4).alias("year"))
    doc_titles = (
        wanted.select("id", F.col("title").alias("t"), "year")
        .unionByName(wanted.select("id", F.col("original_title").alias("t"), "year"))
        .where(F.col("t").isNotNull())
        .distinct()
    )
    doc_texts = doc_titles.select("t").distinct().withColumn("norm", normalize_title("t"))
    doc_norm = doc_titles.join(doc_texts, "t").select("id", "norm", "year")
    credit_norm = _normalized_credit_titles(_credits(spark, tables_dir)).withColumnRenamed("id", "candidate")
    matches = doc_norm.join(credit_norm, ["norm", "year"]).select("id", "candidate").distinct()
    per_doc = matches.groupBy("id").agg(F.count(F.lit(1)).alias("candidates"), F.min("candidate").alias("_one"))
    ids = docs.select("id").distinct()
    return ids.join(per_doc, "id", "left").select(
        "id",
        F.when(F.col("candidates") == 1, F.col("_one")).alias("imdb_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def title_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose current primary title differs from the current document's
    title beyond case, accents and spacing."""
    facts = title_facts(_credits(spark, tables_dir)).select(F.col("id").alias("idImdb"), F.col("titulopincipal").alias("csv_title"))
    docs = chosen_documents(_files(spark, tables_dir), ["title"]).select(
        F.col("imdb_id").alias("idImdb"), F.col("title").alias("doc_title")
    )
    both = facts.join(docs, "idImdb").where(F.col("csv_title").isNotNull() & F.col("doc_title").isNotNull())
    differ = normalize_title("csv_title") != normalize_title("doc_title")
    return both.where(differ).select("idImdb", "csv_title", "doc_title")


def rating_gap_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: current-line rating, current document's mean vote and their gap."""
    facts = title_facts(_credits(spark, tables_dir)).select(F.col("id").alias("idImdb"), "rating")
    docs = chosen_documents(_files(spark, tables_dir), ["vote_average"]).select(
        F.col("imdb_id").alias("idImdb"), "vote_average"
    )
    both = facts.join(docs, "idImdb").where(F.col("rating").isNotNull() & F.col("vote_average").isNotNull())
    return both.select("idImdb", "rating", "vote_average", (F.col("vote_average") - F.col("rating")).alias("gap"))


def cross_source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title keys counted by which sources know them: credit lines, raw
    documents and successful service replies."""
    credits = _credits(spark, tables_dir).select(F.col("id").alias("key"), F.lit(1).alias("c"), F.lit(0).alias("d"), F.lit(0).alias("r"))
    docs = flat_documents(_files(spark, tables_dir)).where(F.col("imdb_id").isNotNull()).select(
        F.col("imdb_id").alias("key"), F.lit(0).alias("c"), F.lit(1).alias("d"), F.lit(0).alias("r")
    )
    replies = raw_table(spark, tables_dir, "lookup_replies")
    ok = ((F.col("status") == 200) & is_json_object("body")).cast("int")
    rep = replies.select(F.col("imdb_id").alias("key"), F.lit(0).alias("c"), F.lit(0).alias("d"), ok.alias("r"))
    flags = credits.unionByName(docs).unionByName(rep).groupBy("key").agg(
        (F.max("c") == 1).alias("in_credits"), (F.max("d") == 1).alias("in_documents"), (F.max("r") == 1).alias("in_replies")
    )
    return flags.groupBy("in_credits", "in_documents", "in_replies").agg(F.count(F.lit(1)).alias("titles"))


def envelope_batch_stats(spark: SparkSession, tables_dir: str, cap: int = 1000) -> DataFrame:
    """Per load date of the raw JSON zone: files, readable batches, documents,
    the largest batch and batches over the ``cap``."""
    parsed = parse_envelopes(_files(spark, tables_dir)).withColumn("n", F.size("movies"))
    readable = F.col("movies").isNotNull()
    return parsed.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(readable, 1)).alias("readable"),
        F.coalesce(F.sum(F.when(readable, F.col("n"))), F.lit(0)).cast("bigint").alias("documents"),
        F.max(F.when(readable, F.col("n"))).cast("int").alias("max_batch"),
        F.count(F.when(readable & (F.col("n") > cap), 1)).alias("over_cap"),
    )


def envelope_fault() -> Column:
    """Why a raw JSON zone file yields no document: ``not_json``, ``empty``,
    ``malformed`` or ``no_documents``, the first that holds; NULL for a good file."""
    movies = F.when(is_json_path(), envelope_documents("content"))
    blank = F.regexp_replace(F.coalesce(F.col("content"), F.lit("")), r"\s+", "") == ""
    return (
        F.when(~is_json_path(), "not_json")
        .when(blank, "empty")
        .when(movies.isNull(), "malformed")
        .when(F.size(movies) == 0, "no_documents")
    )


def bad_envelopes(files: DataFrame) -> DataFrame:
    """Raw JSON zone files that yield no document, with the ``reason``."""
    out = files.select("file_path", load_date_from_path("file_path").alias("load_date"), "content", envelope_fault().alias("reason"))
    return out.where(F.col("reason").isNotNull())


def quarantine_bad_envelopes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """List the files that yield no documents and copy them to the quarantine
    folder (under their own relative paths).  The documents of good files not
    loaded before are added to the trusted table."""
    files = _files(spark, tables_dir)
    bad = bad_envelopes(files)
    root = root or scratch(spark, "quarantine_bad_envelopes")
    write_text_files(bad.select(F.col("file_path").alias("name"), "content"), layout.quarantine(root, "envelopes")).count()
    ingest_new_files(spark, files.where(envelope_fault().isNull()), layout.trusted_json(root))
    return bad.select("file_path", "load_date", "reason")
