"""The whole lake rebuilt from the files of its raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.functions.paths import load_date_from_path
from cinelake.operators.documents import DOCUMENT_ORDER, flat_documents
from cinelake.operators.latest import pick_max, pick_one
from cinelake.operators.model import imdb_side, tmdb_side, wide_result
from cinelake.schemas import CREDIT_FIELDS, DOCUMENT_FIELDS, SERIES_FIELDS
from cinelake.sinks import parquet_sink_overwrite, raw_csv_sink
from cinelake.sinks.files import write_text_files
from cinelake.sinks.versioned import list_files
from cinelake.sources import csv_scan_text, parquet_scan, raw_table
from cinelake.workspace import scratch, stored

COUNTS = "dataset string, load_date date, rows_in bigint, rows_out bigint"


def land_everything(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Lands all lines and all JSON files of the raw tables as files under ``root``."""
    for entity, table, fields in (("movies", "film_credits", CREDIT_FIELDS), ("series", "series_credits", SERIES_FIELDS)):
        lines = raw_table(spark, tables_dir, table)
        for row in lines.select("load_date").distinct().collect():  # one landing per week
            raw_csv_sink(lines.where(F.col("load_date") == row.load_date).select(*fields), layout.raw_csv_dir(root, entity, row.load_date))
    files = raw_table(spark, tables_dir, "envelope_files")
    write_text_files(files.select(F.col("file_path").alias("name"), "content"), root).count()


def landed_lines(spark: SparkSession, root: str, entity: str, fields: list[str]) -> DataFrame:
    """All landed lines of an entity with the load date of their folder."""
    folder = f"{root}/Raw/Local/CSV/{layout.ENTITY_FOLDERS[entity]}"
    if not any(size for _, size in list_files(spark, folder)):
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in fields) + ", load_date date")
    rows = csv_scan_text(spark, f"{folder}/*/*/*/{entity}.csv", with_path=True)
    return rows.select(*fields, load_date_from_path("file_path").alias("load_date"))


def landed_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The documents of all landed JSON files, and the path of every file.

    Spark's readers pass over empty files, so the paths come from the file system.  A
    file that cannot be read gives no document and does not stop the others.
    """
    folder = layout.raw_json_root(root)
    listed = [(path,) for path, _ in list_files(spark, folder) if "/_" not in path[len(folder) :]]
    paths = spark.createDataFrame(listed, "file_path string")
    if not listed:
        return flat_documents(spark.createDataFrame([], "file_path string, content string")), paths
    texts = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return flat_documents(texts.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))), paths


def rebuild_lake(spark: SparkSession, root: str) -> DataFrame:
    """Builds all trusted tables and the wide table from the raw files under ``root``.

    Movie and series lines with an empty field are left out of the trusted tables, as
    are files without documents.  Every table is replaced, and the star schema is
    modelled from the trusted tables just written.  Returns ``dataset, load_date,
    rows_in, rows_out``: what was landed and what was kept, per dataset and load date,
    and for the wide table how many of the kept titles both sources know.
    """
    accounts = []
    for entity, fields, target in (("movies", CREDIT_FIELDS, layout.trusted_csv(root)), ("series", SERIES_FIELDS, layout.trusted_series(root))):
        lines = landed_lines(spark, root, entity, fields)
        parquet_sink_overwrite(lines.na.drop(how="any", subset=fields), target)
        kept = parquet_scan(spark, target).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_out"))
        landed = lines.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_in"))
        accounts.append(landed.join(kept, "load_date", "left").withColumn("dataset", F.lit(f"{entity}_csv")))
    documents, paths = landed_documents(spark, root)
    parquet_sink_overwrite(documents, layout.trusted_json(root))
    documents = parquet_scan(spark, layout.trusted_json(root))
    landed = paths.groupBy(load_date_from_path("file_path").alias("load_date")).agg(F.count(F.lit(1)).alias("rows_in"))
    kept = documents.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_out")).withColumnRenamed("load_date", "_date")
    files = landed.join(kept, F.col("load_date").eqNullSafe(F.col("_date")), "left").drop("_date")
    accounts.append(files.withColumn("dataset", F.lit("movies_json")))

    titles = parquet_scan(spark, layout.trusted_csv(root)).select("id").distinct()
    wide = wide_from_trusted(spark, root)
    parquet_sink_overwrite(wide, layout.processed_wide(root))
    known = parquet_scan(spark, layout.processed_wide(root)).agg(F.count(F.lit(1)).alias("rows_out"))
    processed = titles.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(known)  # one row each
    accounts.append(processed.select(F.lit("processed").alias("dataset"), F.lit(None).cast("date").alias("load_date"), "rows_in", "rows_out"))
    columns = [F.col("dataset"), F.col("load_date"), F.col("rows_in"), F.coalesce("rows_out", F.lit(0).cast("bigint")).alias("rows_out")]
    counts = accounts[0].select(*columns)
    for account in accounts[1:]:
        counts = counts.unionByName(account.select(*columns))
    return stored(counts, "rebuild-counts")


def wide_from_trusted(spark: SparkSession, root: str) -> DataFrame:
    """The star schema's wide table, from the trusted tables under ``root``.

    Of a title's lines the last landing counts, then the first artist and character by
    name; of its documents the last landing, then the most votes and popularity.
    """
    names = ["nomeartista", "personagem"]
    order = [("load_date", "desc"), *((f, "asc") for f in [*names, *(f for f in CREDIT_FIELDS[1:] if f not in names)])]
    lines = pick_one(parquet_scan(spark, layout.trusted_csv(root)), ["id"], order, CREDIT_FIELDS[1:])
    documents = parquet_scan(spark, layout.trusted_json(root)).where("imdb_id is not null")
    payload = ["file_path", "load_date", *(f for f in DOCUMENT_FIELDS if f != "imdb_id")]
    return wide_result(spark, imdb_side(lines), tmdb_side(pick_max(documents, ["imdb_id"], DOCUMENT_ORDER, payload)))


def rebuild_lake_from_raw(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Lands the raw tables as files and rebuilds the lake from the files alone."""
    root = root or scratch(spark, "rebuild_lake_from_raw")
    land_everything(spark, tables_dir, root)
    return rebuild_lake(spark, root)
