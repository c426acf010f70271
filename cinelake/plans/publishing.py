"""What the lake hands to others: title documents, packed files and typed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import layout
from cinelake.functions.parse import dot_decimal, whole_number
from cinelake.operators.documents import chosen_documents, parse_envelopes
from cinelake.operators.latest import current_lines
from cinelake.schemas import CREDIT_FIELDS, NA_MARKER, NULL_MARKER, SERIES_FIELDS
from cinelake.sinks import parquet_sink_overwrite
from cinelake.sinks.files import write_text_files
from cinelake.sinks.published import finish_run
from cinelake.sources import raw_table
from cinelake.workspace import scratch, stored

CATALOG = "kind string, id string, title string, year int, rating double, genres array<string>, artists array<string>, tmdb_id int, overview string"


# -- one document per title ----------------------------------------------------


def title_documents(lines: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    """Title, year, rating, genres and artists of each title key of ``lines``."""
    current = current_lines(lines, payload=["titulopincipal", "anolancamento", "notamedia", "genero"], fields=fields)
    pieces = F.transform(F.split(F.coalesce("genero", F.lit("")), ","), lambda g: F.lower(F.trim(g)))
    genres = F.array_sort(F.array_distinct(F.filter(pieces, lambda g: ~g.isin("", NULL_MARKER.lower()))))
    artists = lines.groupBy("id").agg(F.array_sort(F.collect_set("nomeartista")).alias("artists"))
    return current.join(artists, "id").select(
        F.lit(kind).alias("kind"),
        "id",
        F.col("titulopincipal").alias("title"),
        whole_number("anolancamento", "int").alias("year"),
        dot_decimal("notamedia").alias("rating"),
        genres.alias("genres"),
        "artists",
    )


def title_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One JSON document per movie and series: its current line, all its artists and, for
    a movie, number and overview of its current movie document.  Replaces the catalogue
    and returns it read back."""
    movies = title_documents(raw_table(spark, tables_dir, "film_credits"), "movie", CREDIT_FIELDS)
    series = title_documents(raw_table(spark, tables_dir, "series_credits"), "series", SERIES_FIELDS)
    documents = chosen_documents(raw_table(spark, tables_dir, "envelope_files"), ["id", "overview"])
    documents = documents.select(F.col("imdb_id").alias("id"), F.col("id").cast("int").alias("tmdb_id"), "overview")
    titles = movies.join(documents, "id", "left").unionByName(series, allowMissingColumns=True)
    target = layout.title_catalog(root or scratch(spark, "title_catalog"))
    schema = T.StructType.fromDDL(CATALOG)
    titles.select(*schema.names).write.mode("overwrite").option("ignoreNullFields", "false").json(target)
    return spark.read.schema(schema).json(target)


# -- few large files in place of many small ones -------------------------------


def pack_lines(documents: DataFrame, most_bytes: int) -> DataFrame:
    """``load_date, file_no, content, bytes``: documents as lines of files of bounded size.

    ``documents`` has ``load_date, file_path, place, document``.  A running total of bytes
    is cut every half ``most_bytes``; a document longer than that gets a file alone.
    Totals are added up per source file first, so no date has to pass through one task.
    """
    half = most_bytes // 2
    sized = documents.withColumn("size", F.octet_length("document") + 1)
    small = sized.where(F.col("size") <= half)
    before = Window.partitionBy("load_date").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
    files = small.groupBy("load_date", "file_path").agg(F.sum("size").alias("total"))
    starts = files.select("load_date", "file_path", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("load_date", "file_path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = small.join(starts, ["load_date", "file_path"]).withColumn("file_no", F.format_string("%d", F.floor(offset / half)))
    alone = sized.where(F.col("size") > half).withColumn("file_no", F.concat(F.lit("long-"), F.sha2(F.concat_ws("/", "file_path", "place"), 256)))
    line = F.struct("file_path", "place", "document")
    grouped = placed.drop("start").unionByName(alone).groupBy("load_date", "file_no").agg(F.array_sort(F.collect_list(line)).alias("lines"), F.sum("size").alias("bytes"))
    return grouped.select("load_date", "file_no", F.concat(F.array_join("lines.document", "\n"), F.lit("\n")).alias("content"), "bytes")


def compact_raw_batches(spark: SparkSession, tables_dir: str, most_bytes: int = 8_000_000, root: str | None = None) -> DataFrame:
    """Packs the documents of each load date into JSON-lines files of at most ``most_bytes``.

    Readers of a date see its new files only once all are written.  Returns
    ``load_date, files_in, documents, files_out, bytes``.
    """
    root, run = root or scratch(spark, "compact_raw_batches"), uuid.uuid4().hex
    parsed = parse_envelopes(raw_table(spark, tables_dir, "envelope_files"), T.StringType()).where("load_date is not null")
    documents = stored(parsed.select("load_date", "file_path", F.posexplode("movies").alias("place", "document")).where("document is not null"), "raw-documents")
    packed = pack_lines(documents, most_bytes)
    name = F.concat_ws("/", F.date_format("load_date", "yyyy/MM/dd"), F.lit(run), F.concat("file_no", F.lit(".jsonl")))
    write_text_files(packed.select(name.alias("name"), "content"), layout.packed_json_root(root)).count()
    counts = documents.groupBy("load_date").agg(F.countDistinct("file_path").alias("files_in"), F.count(F.lit(1)).alias("documents"))
    written = packed.groupBy("load_date").agg(F.count(F.lit(1)).alias("files_out"), F.sum("bytes").cast("bigint").alias("bytes"))
    result = stored(counts.join(written, "load_date"), "packed-dates")
    for row in result.select("load_date").collect():
        finish_run(spark, layout.dated(layout.packed_json_root(root), row.load_date), run)
    return result


# -- column types that fit all load dates ---------------------------------------

MARKERS = (NULL_MARKER, NA_MARKER)


def column_types(lines: DataFrame, fields: list[str]) -> DataFrame:
    """``field, type, typed_as, markers, misfits`` of text columns, in one pass.

    ``type`` is the narrowest of ``bigint``, ``double`` and ``string`` that holds every
    value, ``typed_as`` the same without null markers.
    """
    counts = []
    for name in fields:
        value = F.col(name)
        marker = value.isin(*MARKERS)
        number = value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
        whole = value.rlike(r"\A-?[0-9]+\z") & value.try_cast("bigint").isNotNull()
        n = lambda condition: F.count(F.when(condition, 1))
        parts = {"filled": F.count(value), "markers": n(marker), "numbers": n(number), "wholes": n(whole)}
        counts.append(F.struct(F.lit(name).alias("field"), *[c.alias(k) for k, c in parts.items()]))
    fit = lambda n: F.when((n == 0) | (F.col("numbers") < n), "string").when(F.col("wholes") < n, "double").otherwise("bigint")
    real = F.col("filled") - F.col("markers")
    found = lines.agg(F.array(*counts).alias("found")).select(F.inline("found"))
    return found.select("field", fit(F.col("filled")).alias("type"), fit(real).alias("typed_as"), "markers", (real - F.col("numbers")).alias("misfits"))


def infer_csv_types(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Finds one type per CSV column that fits all load dates, whatever their order, and
    writes the movie and series lines as tables of these types, null markers as NULL in
    number columns.  A date that widens a column widens the whole table."""
    root, results = root or scratch(spark, "infer_csv_types"), []
    for dataset, table, fields in (("movies", "film_credits", CREDIT_FIELDS), ("series", "series_credits", SERIES_FIELDS)):
        lines = raw_table(spark, tables_dir, table)
        types = column_types(lines, fields).collect()  # one row per column
        typed = [F.col(t.field) if t.typed_as == "string" else F.col(t.field).try_cast(t.typed_as).alias(t.field) for t in types]
        parquet_sink_overwrite(lines.select(*typed, "load_date"), layout.typed_lines(root, dataset))
        results += [(dataset, *t) for t in types]
    return spark.createDataFrame(results, "dataset string, field string, type string, typed_as string, markers bigint, misfits bigint")
