"""The operators applied to whole corpus tables.

Every function takes the session and the folder of the tables (``documents``,
``pages``, ``embeddings`` and ``labels``, one Parquet dataset each) and returns
one row per row of its table unless stated otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, html, jaccard, language, licenses, mixing, nearest, quality, sharding, simhash, toxicity, whitening
from cinelake.sources.tables import raw_table
from cinelake.workspace import stored


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether the quality rules keep it."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    judged = quality.apply_quality_rules(docs, carry_text=False)
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def documents_by_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encoded(docs, vocabulary, ids=False).drop("text")


def documents_by_near_duplicate_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest ``doc_id`` of its near-duplicates."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = stored(simhash.with_fingerprints(docs, carry_text=False), "document-fingerprints")
    return simhash.near_duplicates(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", language.held_out(F.col("doc_id")).alias("held_out"))
    model = language.learn(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.identify(docs.select("doc_id", "text", "held_out"), model).drop("text")


def documents_by_share_of_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    sized = raw_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(sized, carry_text=False)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def documents_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document along a Hilbert curve through its metadata."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return sharding.shard(docs, carry_text=False).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by inner product, of every fiftieth one."""
    return nearest.top_k(raw_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def documents_by_license(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices found in every document."""
    found = licenses.scan_licenses(raw_table(spark, tables_dir, "documents").select("doc_id", "text"), carry_text=False)
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["word"]).alias("first_word"),
        F.array_max(exact["word"]).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["score"]), F.lit(0.0)).alias("score"),
    )


def documents_by_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, raw_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return toxicity.grade(docs, model, carry_text=False)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    found = html.main_text(raw_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_by_similar_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of word 3-grams of every document and the smallest ``doc_id`` it is linked
    with over sets of 3-grams that agree by nine tenths."""
    return jaccard.similar_documents(raw_table(spark, tables_dir, "documents").select("doc_id", "text"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the eight leading components, whitened."""
    vectors = whitening.whole_vectors(raw_table(spark, tables_dir, "embeddings"))
    return whitening.whitened(vectors, whitening.leading_components(vectors))
