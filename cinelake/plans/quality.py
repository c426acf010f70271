"""Data quality of the raw credit lines: format rules with a quarantine, and
a reader that treats the usual null markers as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.schemas import CREDIT_FIELDS, DEFAULT_NULL_TOKENS, NULL_MARKER
from cinelake.sinks import parquet_sink_overwrite
from cinelake.sources import parquet_scan, raw_table
from cinelake.sources.files import typed_with_null_tokens
from cinelake.workspace import scratch

# Types given to the numeric columns by the null-marker reader.
NULL_TOKEN_TYPES = {
    "anolancamento": "bigint",
    "tempominutos": "bigint",
    "notamedia": "double",
    "numerovotos": "bigint",
    "anonascimento": "bigint",
    "anofalecimento": "bigint",
}


def csv_null_token_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie lines with the usual null markers as NULL and numbers typed."""
    credits = raw_table(spark, tables_dir, "film_credits").select(*CREDIT_FIELDS, "load_date")
    return typed_with_null_tokens(credits, NULL_TOKEN_TYPES, DEFAULT_NULL_TOKENS)


def _marker_or(c: str, ok: Column) -> Column:
    """The rule fails unless the field is ``\\N`` or satisfies ``ok``; NULL passes."""
    col = F.col(c)
    return F.coalesce(~((col == F.lit(NULL_MARKER)) | ok), F.lit(False))


def credit_rules() -> dict[str, Column]:
    """Format rules of a credit line, each True when the line fails it."""
    year = F.col("anolancamento")
    rating = F.col("notamedia")
    return {
        "bad_id": F.coalesce(~F.col("id").rlike(r"^tt[0-9]{7,}\z"), F.lit(False)),
        "missing_field": F.greatest(*[F.col(c).isNull() for c in CREDIT_FIELDS]),
        "bad_year": _marker_or(
            "anolancamento",
            year.rlike(r"^[0-9]{4}\z") & year.try_cast("int").between(1870, 2030),
        ),
        "bad_runtime": _marker_or("tempominutos", F.col("tempominutos").rlike(r"^[0-9]+\z")),
        "bad_rating": _marker_or(
            "notamedia",
            rating.rlike(r"^[0-9]+\.[0-9]\z") & rating.try_cast("double").between(1.0, 10.0),
        ),
        "bad_votes": _marker_or("numerovotos", F.col("numerovotos").rlike(r"^[0-9]+\z")),
        "bad_gender": F.coalesce(~F.col("generoartista").isin("actor", "actress"), F.lit(False)),
    }


def with_failed_rules(credits: DataFrame) -> DataFrame:
    """Add ``rules``: the names of the rules each line fails (empty if none)."""
    rules = credit_rules()
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull())
    return credits.withColumn("rules", failed)


def route_credit_lines(credits: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write failing lines with their rules to quarantine and passing lines to
    trusted; return both tables read back and a count per rule."""
    spark = credits.sparkSession
    checked = with_failed_rules(credits)
    bad_path = layout.quarantine(root, "credit_lines")
    good_path = f"{root}/Trusted/Parquet/Movies/Validated"
    parquet_sink_overwrite(checked.where(F.size("rules") > 0), bad_path)
    parquet_sink_overwrite(checked.where(F.size("rules") == 0).drop("rules"), good_path)
    quarantined = parquet_scan(spark, bad_path)
    counts = quarantined.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))
    counts_path = layout.quarantine(root, "credit_line_rules")
    parquet_sink_overwrite(counts, counts_path)
    return {"quarantine": quarantined, "trusted": parquet_scan(spark, good_path), "counts": parquet_scan(spark, counts_path)}


def validate_credit_rows(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per (line, failed rule), read back from the quarantine written
    by :func:`route_credit_lines`."""
    credits = raw_table(spark, tables_dir, "film_credits")
    routed = route_credit_lines(credits, root or scratch(spark, "validate_credit_rows"))
    return routed["quarantine"].select("id", "nomeartista", "load_date", "landed_at", F.explode("rules").alias("rule"))
