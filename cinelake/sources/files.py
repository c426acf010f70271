"""File readers of the raw and trusted zones.

CSV readers share one set of options: UTF-8, a header line, the pipe as
separator and the double quote as both quote and escape character, so a
doubled quote inside a quoted field reads back as one quote.  Outer spaces are
kept.  JSON envelopes are whole-file objects and are read with ``multiLine``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import layout
from cinelake.functions.parse import dot_decimal, null_tokens, whole_number
from cinelake.schemas import DEFAULT_NULL_TOKENS

PIPE = "|"
#: Stands for a quoted empty field while a file is read; a private character of Unicode.
QUOTED_EMPTY = "\ue000"


def _csv_options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = PIPE) -> DataFrame:
    """Delimited text with a header, types inferred.  Empty fields are NULL;
    markers such as ``\\N`` stay text (and keep their column a string)."""
    return spark.read.options(**_csv_options(sep)).option("inferSchema", "true").csv(path)


def csv_scan_text(spark: SparkSession, path: str, sep: str = PIPE, with_path: bool = False) -> DataFrame:
    """Delimited text with a header, every column read as text.

    Values come back as :func:`cinelake.sinks.raw_csv_sink` got them: line breaks
    inside quotes belong to the value, an empty field is NULL, and a quoted empty
    one is empty text.  Spark reads files with such line breaks whole, so the
    sink bounds their length.  ``with_path`` adds the ``file_path`` of each line.
    """
    rows = spark.read.options(**_csv_options(sep)).option("multiLine", "true").option("emptyValue", QUOTED_EMPTY).csv(path)
    values = [F.when(F.col(f"`{c}`") == QUOTED_EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in rows.columns]
    return rows.select(*values, *[F.col("_metadata.file_path").alias("file_path")] * with_path)


def csv_scan_schema(spark: SparkSession, path: str, schema: T.StructType, sep: str = PIPE) -> DataFrame:
    """Delimited text bound to a declared schema by position.

    Unparsable numbers become NULL and missing trailing fields are NULL; the
    row is kept.
    """
    return spark.read.options(**_csv_options(sep)).schema(schema).csv(path)


def typed_with_null_tokens(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
) -> DataFrame:
    """Treat exact null markers as NULL, then type the listed columns.

    Numbers are parsed only from plain numbers (``7,3`` gives NULL).  Other
    columns stay text; columns not in the frame are ignored.
    """
    tokens = list(tokens)
    types = dict(types or {})
    out = []
    for name, dtype in df.dtypes:
        if dtype != "string":
            out.append(df[name])
            continue
        c = null_tokens(df[name], tokens)
        target = types.get(name)
        if target in ("double", "float"):
            c = dot_decimal(c).cast(target)
        elif target in ("bigint", "int", "smallint"):
            c = whole_number(c, target)
        out.append(c.alias(name))
    return df.select(*out)


def csv_scan_null_tokens(
    spark: SparkSession,
    path: str,
    sep: str = PIPE,
    tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Delimited text read as strings, with several null markers and typed numbers."""
    return typed_with_null_tokens(csv_scan_text(spark, path, sep), types, tokens)


def json_scan_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON objects with a declared schema; absent fields are NULL."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def json_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON objects with the nested schema inferred, one row per file."""
    return spark.read.option("multiLine", "true").json(path)


def json_scan_schema_reuse(spark: SparkSession, path: str, sample_path: str | None = None) -> DataFrame:
    """Infer the schema once (from ``sample_path`` when given) and read ``path`` with it fixed."""
    schema = json_scan_inferred(spark, sample_path or path).schema
    return json_scan_schema(spark, path, schema)


def json_scan_permissive(spark: SparkSession, glob: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON from a glob such as ``.../*.json``.  A malformed file
    gives a row with NULL fields instead of failing the job."""
    reader = spark.read.option("multiLine", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(glob)


def json_scan_lines(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines: one JSON value per line, split across tasks like text."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A trusted or processed Parquet dataset."""
    return spark.read.parquet(path)


def snapshot_scan(spark: SparkSession, root: str, fmt: str, entity: str, load_date, **kwargs) -> DataFrame:
    """Read one load date of the raw zone; other days are never listed.

    ``fmt`` is ``csv`` (the entity's landed CSV) or ``json`` (that day's envelopes).
    """
    if fmt == "csv":
        return csv_scan_text(spark, layout.raw_csv_dir(root, entity, load_date), **kwargs)
    if fmt == "json":
        reader = (
            spark.read.option("multiLine", "true")
            .option("mode", "PERMISSIVE")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.json")
        )
        schema = kwargs.get("schema")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(layout.raw_json_dir(root, load_date))
    raise ValueError(f"unknown format {fmt!r}")
