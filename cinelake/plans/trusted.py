"""Raw to trusted: land the CSV files, convert credit lines and movie
documents to Parquet, and run the enrichment that fetches documents.

Jobs that take a load date default to the latest landing in the data, the
date a daily run would process.  Jobs that write take a lake ``root``; the
``(spark, tables_dir)`` forms write to a fresh folder under the session's
checkpoint folder and return what they wrote, read back from the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.functions.json import json_parse
from cinelake.functions.parse import dot_decimal, whole_number
from cinelake.operators import enrich
from cinelake.operators.documents import flat_documents, parse_envelopes
from cinelake.operators.latest import pick_one
from cinelake.operators.model import imdb_side, tmdb_side, wide_result
from cinelake.operators.transforms import (
    drop_columns,
    drop_duplicates,
    drop_null_rows,
    fill_columns_text,
    fill_columns_zero,
    fill_numeric_zero,
    rename_columns,
)
from cinelake.plans.common import as_date, latest_date
from cinelake.schemas import (
    CLEAN_DROPPED_FIELDS,
    CLEAN_ZEROED_FIELDS,
    CREDIT_FIELDS,
    DOCUMENT_FIELDS,
    DOCUMENT_SCHEMA,
    ENVELOPE_SCHEMA,
    FILL_NULL_TEXT,
    FILL_ZERO_NUMBERS,
    FILL_ZERO_TEXT,
    SERIES_FIELDS,
)
from cinelake.sinks import (
    parquet_sink_coalesce,
    parquet_sink_overwrite,
    parquet_sink_strict,
    raw_csv_sink,
)
from cinelake.sinks.published import publish_batches
from cinelake.sinks.versioned import is_committed
from cinelake.sources import csv_scan_text, json_scan_schema, parquet_scan, raw_table
from cinelake.workspace import scratch, stored

TRUSTED_RENAMES = {"titulopincipal": "tituloPrincipal", "id": "id_IMDB"}


# -- credit lines ------------------------------------------------------------


def lines_of(df: DataFrame, load_date, fields=CREDIT_FIELDS) -> DataFrame:
    """The CSV fields of the lines landed on ``load_date``."""
    return df.where(F.col("load_date") == F.lit(as_date(load_date))).select(*fields)


def clean_credit_lines(lines: DataFrame, fields=CREDIT_FIELDS) -> DataFrame:
    """Trusted cleaning: drop lines with an empty (NULL) field, then rename.
    Null markers such as ``\\N`` are values here and are kept."""
    return rename_columns(drop_null_rows(lines.select(*fields)), TRUSTED_RENAMES)


def fill_credit_lines(lines: DataFrame) -> DataFrame:
    """The typed, null-filled form of credit lines (16 declared columns).

    Numbers come only from plain numbers; NULL becomes 0 in the numbers,
    ``"0"`` in the number-like text columns and ``"null"`` in the text columns.
    The lines have no end-year field, so ``anotermino`` is NULL.
    """
    typed = lines.select(
        "id",
        "titulopincipal",
        "titulooriginal",
        whole_number("anolancamento").alias("anolancamento"),
        "tempominutos",
        "genero",
        dot_decimal("notamedia").alias("notamedia"),
        whole_number("numerovotos").alias("numerovotos"),
        *CREDIT_FIELDS[8:],
        F.lit(None).cast("string").alias("anotermino"),
    )
    typed = fill_columns_zero(typed, FILL_ZERO_NUMBERS + FILL_ZERO_TEXT)
    return fill_columns_text(typed, FILL_NULL_TEXT, "null")


def _credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "film_credits")


def _default_date(df: DataFrame, load_date):
    return as_date(load_date) if load_date is not None else latest_date(df)


def trusted_credits_clean(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """One load date's movie lines as the cleaned trusted table (replaced on rerun)."""
    credits = _credits(spark, tables_dir)
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "trusted_credits_clean")
    target = layout.trusted_csv(root)
    parquet_sink_overwrite(clean_credit_lines(lines_of(credits, d)), target)
    return parquet_scan(spark, target)


def trusted_credits_plain(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """One load date's movie lines converted to Parquet with no cleaning."""
    credits = _credits(spark, tables_dir)
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "trusted_credits_plain")
    target = layout.trusted_csv(root)
    parquet_sink_overwrite(lines_of(credits, d), target)
    return parquet_scan(spark, target)


def trusted_credits_filled(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """One load date's movie lines typed and null-filled, written to a dated
    folder that must not exist yet; no line is dropped."""
    credits = _credits(spark, tables_dir)
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "trusted_credits_filled")
    target = layout.trusted_filled_dated(root, d)
    parquet_sink_strict(fill_credit_lines(lines_of(credits, d)), target)
    return parquet_scan(spark, target)


def trusted_series(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """One load date's series lines (with end year) as the cleaned trusted series table."""
    series = raw_table(spark, tables_dir, "series_credits")
    d = _default_date(series, load_date)
    root = root or scratch(spark, "trusted_series")
    target = layout.trusted_series(root)
    parquet_sink_overwrite(clean_credit_lines(lines_of(series, d, SERIES_FIELDS), SERIES_FIELDS), target)
    return parquet_scan(spark, target)


BACKFILL_NOTE = "load_date date, rows_in bigint, fingerprint string, rows_out bigint"


def backfill_load_dates(
    spark: SparkSession, tables_dir: str, first=None, last=None, root: str | None = None
) -> DataFrame:
    """Rebuild the cleaned trusted table per load date in ``[first, last]``.

    Each date has its own folder and only that folder is replaced.  Beside its
    data lies a fingerprint of the source lines, written last.  A date whose
    fingerprint is unchanged is skipped, so a stopped backfill resumes where it
    stopped, a rerun changes nothing, and a date that got new lines is rebuilt.
    Returns, per date, the lines in and the lines kept.
    """
    credits = _credits(spark, tables_dir)
    root = root or scratch(spark, "backfill_load_dates")
    scope = credits
    if first is not None:
        scope = scope.where(F.col("load_date") >= F.lit(as_date(first)))
    if last is not None:
        scope = scope.where(F.col("load_date") <= F.lit(as_date(last)))
    line = F.xxhash64(*CREDIT_FIELDS).cast("decimal(38,0)")
    sources = scope.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_in"), F.sum(line).cast("string").alias("fingerprint"))
    kept = []
    # One row per landing date: the list of dates is small.
    for source in sources.orderBy("load_date").collect():
        target = layout.trusted_csv_dated(root, source.load_date)
        # Readers of the data skip names that begin with an underscore.
        note = f"{target}/_source"
        known = parquet_scan(spark, note).first() if is_committed(spark, target) and is_committed(spark, note) else None
        if known is None or (known.rows_in, known.fingerprint) != (source.rows_in, source.fingerprint):
            parquet_sink_overwrite(clean_credit_lines(lines_of(credits, source.load_date)), target)
            known = (*source, parquet_scan(spark, target).count())
            parquet_sink_overwrite(spark.createDataFrame([known], BACKFILL_NOTE), note)
        kept.append((known[0], known[1], known[3]))
    return spark.createDataFrame(kept, "load_date date, rows_in bigint, rows_out bigint")


# -- landing ------------------------------------------------------------------


def land_raw_csv(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """Land one load date's movie and series lines as pipe-delimited CSV with a
    header under the dated raw folders, replacing only that date.

    Returns ``entity, load_date, path, lines``; ``lines`` is counted from the
    landed files read back, 0 when the date has no lines (nothing is written).
    """
    credits = _credits(spark, tables_dir)
    series = raw_table(spark, tables_dir, "series_credits")
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "land_raw_csv")
    out = []
    for entity, table, fields in (("movies", credits, CREDIT_FIELDS), ("series", series, SERIES_FIELDS)):
        path = layout.raw_csv_dir(root, entity, d)
        rows = lines_of(table, d, fields)
        if rows.isEmpty():
            out.append(spark.createDataFrame([(entity, d, path, 0)], "entity string, load_date date, path string, lines bigint"))
            continue
        raw_csv_sink(rows, path)
        landed = csv_scan_text(spark, path).agg(F.count(F.lit(1)).alias("lines"))
        out.append(landed.select(F.lit(entity).alias("entity"), F.lit(d).alias("load_date"), F.lit(path).alias("path"), "lines"))
    result = out[0]
    for other in out[1:]:
        result = result.unionByName(other)
    return result


# -- movie documents ----------------------------------------------------------


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "envelope_files")


def trusted_movies_exploded(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every readable envelope file flattened to one trusted row per document."""
    root = root or scratch(spark, "trusted_movies_exploded")
    target = layout.trusted_json(root)
    parquet_sink_overwrite(flat_documents(_envelopes(spark, tables_dir)), target)
    return parquet_scan(spark, target)


def clean_documents(docs: DataFrame) -> DataFrame:
    """Zero missing numbers, drop five fields, keep one copy of each row (in that order)."""
    zeroed = fill_numeric_zero(docs.select(*DOCUMENT_FIELDS), CLEAN_ZEROED_FIELDS)
    return drop_duplicates(drop_columns(zeroed, CLEAN_DROPPED_FIELDS))


def trusted_movies_clean(spark: SparkSession, tables_dir: str, load_date=None, root: str | None = None) -> DataFrame:
    """One load date's documents cleaned and deduplicated, written where no table exists yet."""
    files = _envelopes(spark, tables_dir)
    docs = flat_documents(files)
    d = as_date(load_date) if load_date is not None else latest_date(parse_envelopes(files))
    root = root or scratch(spark, "trusted_movies_clean")
    target = layout.trusted_json_clean(root)
    parquet_sink_strict(clean_documents(docs.where(F.col("load_date") == F.lit(d))), target)
    return parquet_scan(spark, target)


def compact_json_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Successful reply bodies, each parsed as one JSON line, compacted into a
    single Parquet file after dropping incomplete documents.  Unreadable
    bodies give no row.

    One task has to write the single file, so all other work is done before:
    the complete documents are first written in parallel, densely compressed,
    and that task only reads them back."""
    replies = raw_table(spark, tables_dir, "lookup_replies")
    parsed = replies.where(F.col("status") == 200).select(json_parse("body", DOCUMENT_SCHEMA).alias("d"))
    docs = parsed.where(F.col("d").isNotNull()).select("d.*")
    root = root or scratch(spark, "compact_json_lines")
    target = layout.trusted_json_lines(root)
    parquet_sink_coalesce(stored(drop_null_rows(docs), "complete-documents", compression="zstd"), target, 1)
    return parquet_scan(spark, target)


# -- enrichment ---------------------------------------------------------------


def genre_keys(lines: DataFrame, genre: str) -> DataFrame:
    """Distinct title keys whose genre text is exactly ``genre`` (whole value, case-sensitive)."""
    return lines.where(F.col("genero") == F.lit(genre)).select("id").distinct()


def run_enrichment(
    keys: DataFrame, documents: DataFrame, root: str, load_date, batch_size: int = 1000
) -> tuple[DataFrame, list[str]]:
    """Batch the keys, look each up once and publish one envelope file per batch
    in the dated raw folder, in place of those of earlier runs.  Returns the
    per-key result with ``body``, and the files written."""
    batched = enrich.assign_batches(keys, "id", batch_size)
    looked = stored(enrich.lookup_enrich(batched, "id", documents), "looked-up-keys")
    batches = enrich.pack_envelopes(looked).withColumn("load_date", F.lit(load_date))
    return looked, publish_batches(batches, root, [load_date])


def enrich_genre_lookup(
    spark: SparkSession,
    tables_dir: str,
    load_date=None,
    genre: str = "Romance",
    batch_size: int = 1000,
    root: str | None = None,
) -> DataFrame:
    """Pick one genre's title keys of a load date, cut them into batches, look
    each key up once (in the service's reply log) and write one JSON envelope
    per batch to the dated raw JSON folder.

    Returns ``imdb_id, position, batch_no, found, tmdb_id``.
    """
    credits = _credits(spark, tables_dir)
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "enrich_genre_lookup")
    keys = genre_keys(lines_of(credits, d), genre)
    documents = enrich.latest_found_documents(raw_table(spark, tables_dir, "lookup_replies"))
    looked, _ = run_enrichment(keys, documents, root, d, batch_size)
    return looked.select(
        F.col("id").alias("imdb_id"), "position", "batch_no", "found", F.col("tmdb_id").cast("int").alias("tmdb_id")
    )


# -- the daily chain ------------------------------------------------------------


def daily_lake_refresh(
    spark: SparkSession,
    tables_dir: str,
    load_date=None,
    genre: str = "Romance",
    batch_size: int = 1000,
    root: str | None = None,
) -> DataFrame:
    """Run the whole chain for one load date and return that date's wide table.

    1. Land the date's movie and series lines as CSV in the raw zone.
    2. Read the landed movie CSV back, pick the genre's keys, look them up
       and write one envelope per batch.
    3. Write the trusted credit table (from the landed CSV) and the trusted
       document table (from the written envelopes).
    4. Model the date's complete lines and found documents as the star
       schema and write the wide table to the date's processed folder.

    Every output is replaced on rerun, so rerunning a date gives the same rows.
    """
    credits = _credits(spark, tables_dir)
    d = _default_date(credits, load_date)
    root = root or scratch(spark, "daily_lake_refresh")

    lines = {row.entity: row.lines for row in land_raw_csv(spark, tables_dir, d, root).collect()}
    if lines["movies"]:
        landed = csv_scan_text(spark, layout.raw_csv_dir(root, "movies", d))
    else:
        landed = lines_of(credits, d).limit(0)

    keys = genre_keys(landed, genre)
    documents = enrich.latest_found_documents(raw_table(spark, tables_dir, "lookup_replies"))
    looked, files = run_enrichment(keys, documents, root, d, batch_size)

    parquet_sink_overwrite(clean_credit_lines(landed), layout.trusted_csv(root))
    envelopes = json_scan_schema(spark, files, ENVELOPE_SCHEMA) if files else spark.createDataFrame([], ENVELOPE_SCHEMA)
    parquet_sink_overwrite(envelopes.select(F.explode("movies").alias("m")).select("m.*"), layout.trusted_json(root))

    # The day's current line per title among complete lines (landing time is
    # in the raw table, not in the landed CSV).
    day = lines_of(credits, d, CREDIT_FIELDS + ["landed_at"]).withColumn("load_date", F.lit(d))
    complete = day.na.drop(how="any", subset=CREDIT_FIELDS)
    current = pick_one(complete, ["id"], [("landed_at", "desc"), ("nomeartista", "asc"), ("personagem", "asc")], CREDIT_FIELDS[1:])
    found = looked.where("found").select(
        F.col("id").alias("imdb_id"), json_parse("body", DOCUMENT_SCHEMA).alias("d")
    ).select("imdb_id", *[F.col("d")[f].alias(f) for f in DOCUMENT_FIELDS if f != "imdb_id"])
    found = found.withColumn("load_date", F.lit(d)).withColumn("file_path", F.lit(None).cast("string"))
    result = wide_result(spark, imdb_side(current), tmdb_side(found))
    target = layout.processed_wide_dated(root, d)
    parquet_sink_overwrite(result, target)
    return parquet_scan(spark, target)

