"""From raw documents to training data: the corpus operators as stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, language, mixing, quality, simhash
from cinelake.sources.tables import raw_table
from cinelake.workspace import stored


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole row) beside the short columns that the operators read, so
    no column of theirs can clash with one of the documents.  The text is read as
    ``doc.text`` and not written twice."""
    return docs.select(F.struct("*").alias("doc"), "doc_id", "lang", "source")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.apply_quality_rules(whole_rows(docs), text="doc.text").where("kept").select("doc.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, least_share: float = 0.4) -> DataFrame:
    """Documents of which one language holds at least ``least_share`` of the words.

    The labeller learns from the documents' own language column.  Where no document
    has a language there is nothing to learn from, and every one with a letter is kept.
    """
    model = language.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.select(F.struct("*").alias("doc")), model, "doc.text")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least_share)).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.one_of_each(whole_rows(docs), text="doc.text").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, from never to twice."""
    return mixing.mixed_rows(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_known_language),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table, each written before the next one reads it."""
    docs = raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
