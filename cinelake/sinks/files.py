"""Writers of the raw, trusted and processed zones.

Writes run in parallel, one file per task, unless a single output file is
asked for.  Overwrites replace only the folder they are given, so rerunning a
day replaces that day's data and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sinks.versioned import full_path
from cinelake.sources.files import PIPE


def raw_csv_sink(df: DataFrame, path: str, sep: str = PIPE, rows_per_file: int = 500_000) -> None:
    """Land rows as UTF-8 delimited text with a header, replacing ``path``.

    Values round-trip unchanged: fields holding the separator, quotes, line
    breaks or outer spaces are quoted, and a quote inside a field is doubled.
    NULL is written as an empty field, empty text as a quoted one.  A file holds
    at most ``rows_per_file`` rows, so that readers can share the work.
    """
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def parquet_sink_strict(df: DataFrame, path: str) -> None:
    """Write Parquet; fail if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)


def parquet_sink_overwrite(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def parquet_sink_coalesce(df: DataFrame, path: str, n: int = 1) -> None:
    """Overwrite as ``n`` files by merging partitions, without a shuffle.

    The merge also narrows the work upstream of it to ``n`` tasks; prefer
    :func:`parquet_sink_repartition` when that work is heavy.
    """
    df.coalesce(n).write.mode("overwrite").parquet(path)


def parquet_sink_repartition(df: DataFrame, path: str, n: int = 1) -> None:
    """Overwrite as ``n`` files after a shuffle, so the work before it stays parallel."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def _filesystem(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_text_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` as a file named ``name`` under ``folder``.

    Each task writes its own rows, and a retried one writes the same files again.
    Returns ``name, path``; the files are written when that frame is evaluated.
    """

    folder = full_path(files.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(folder)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            out_paths = []
            for name, content in zip(pdf["name"], pdf["content"]):
                target = f"{base}/{name}"
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write((content or "").encode("utf-8"))
                out_paths.append(f"{folder.rstrip('/')}/{name}")
            yield pd.DataFrame({"name": pdf["name"], "path": out_paths})

    return files.select("name", F.coalesce("content", F.lit("")).alias("content")).mapInPandas(
        write, "name string, path string"
    )
