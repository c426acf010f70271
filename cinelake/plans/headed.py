"""Delimited files whose columns are found by the names in each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.schemas import SERIES_FIELDS
from cinelake.sinks import parquet_sink_overwrite
from cinelake.sources.files import PIPE
from cinelake.workspace import stored

#: Reads each line as one column: a separator that no text holds, and no quotes.
WHOLE_LINE = {"sep": "\ue001\ue002\ue003", "quote": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_headers(spark: SparkSession, folder: str, sep: str = PIPE) -> DataFrame:
    """``file_path, header`` with the lower-case column names of every file below ``folder``,
    and the columns that Spark finds in its folders' names."""
    lines = spark.read.text(folder)
    partitions = [c for c in lines.columns if c != "value"]
    first = lines.where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file_path"), *partitions, "value", F.monotonically_increasing_id().alias("place")
    )
    names = F.split(F.lower(F.min_by("value", "place")), f"\\Q{sep}\\E", -1)
    return first.groupBy("file_path", *partitions).agg(names.alias("header"))


def split_lines(spark: SparkSession, folder: str, headers: DataFrame, sep: str = PIPE) -> DataFrame:
    """``file_path, line, header, fields`` of every line behind a header; blank lines are
    passed over.  Quotes are ordinary text."""
    lines = spark.read.options(**WHOLE_LINE).option("header", "true").schema("line string").csv(folder)
    lines = lines.select("*", F.col("_metadata.file_path").alias("file_path"))
    return lines.join(headers.select("file_path", "header"), "file_path").withColumn("fields", F.split("line", f"\\Q{sep}\\E", -1))


def named_field(name: str) -> Column:
    """The field under a header name; NULL if it is empty or the file has no such column."""
    return F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit(""))


def read_by_header(spark: SparkSession, folder: str, root: str, dataset: str, declared: list[str] = SERIES_FIELDS) -> DataFrame:
    """Reads the files below ``folder``, which has one ``load_date=...`` folder per date.

    Lines with as many fields as their header go to the accepted lines of ``dataset``
    under the ``declared`` columns, missing ones NULL.  The others go to its quarantine
    unchanged, with their file.  Both tables are replaced.  Returns per load date
    ``lines``, those ``set_aside``, the declared columns that are ``moved`` to another
    position or ``missing`` in a header, and the number of ``artists`` accepted.
    """
    headers = stored(file_headers(spark, folder), "file-headers")
    lines = split_lines(spark, folder, headers)
    fits = F.size("fields") == F.size("header")
    accepted, aside = layout.accepted_lines(root, dataset), layout.quarantine(root, f"lines-{dataset}")
    parquet_sink_overwrite(lines.where(fits).select("load_date", *[named_field(name).alias(name) for name in declared]), accepted)
    parquet_sink_overwrite(lines.where(~fits).select("load_date", "file_path", "line"), aside)

    positions = [(name, F.array_position("header", name), place) for place, name in enumerate(declared, 1)]
    found = headers.groupBy("load_date").agg(
        _names_where([(name, (at > 0) & (at != place)) for name, at, place in positions]).alias("moved"),
        _names_where([(name, at == 0) for name, at, _ in positions]).alias("missing"),
    )
    kept = spark.read.parquet(accepted).groupBy("load_date").agg(F.count(F.lit(1)).alias("kept"), F.countDistinct("nomeartista").alias("artists"))
    refused = spark.read.parquet(aside).groupBy("load_date").agg(F.count(F.lit(1)).alias("refused"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0).cast("bigint"))
    return found.join(kept, "load_date", "left").join(refused, "load_date", "left").select(
        "load_date", (count("kept") + count("refused")).alias("lines"), count("refused").alias("set_aside"), "moved", "missing", count("artists").alias("artists")
    )


def _names_where(conditions: list[tuple[str, Column]]) -> Column:
    """The names, in order, whose condition holds in any row of a group."""
    return F.array_compact(F.array(*[F.when(F.bool_or(holds), F.lit(name)) for name, holds in conditions]))
