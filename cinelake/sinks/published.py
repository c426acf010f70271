"""Dated folders of which readers see whole, finished runs only.

A run writes its files to a folder of its own, and then one empty marker whose name
says which run it was.  Creating the marker is one atomic step, so readers see the
state before or after it and never a mixture, and a run that stops early is never
seen.  A run either replaces what the date held or adds to it.  Old runs stay on disk
until someone cleans up, and readers ignore them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import layout
from cinelake.sinks.files import write_text_files
from cinelake.sinks.versioned import list_files, touch

#: Readers of data skip names that begin with an underscore.
MARKERS = "_finished"
MARKER = re.compile(r"(\d{8})\.(replaces|adds)\.(\w+)")


def finish_run(spark: SparkSession, folder: str, run: str, adds: bool = False) -> None:
    """Makes the files in ``<folder>/<run>`` what readers of ``folder`` see.

    With ``adds`` they see them beside those of earlier runs.
    """
    last = max((int(m[1]) for m in _markers(spark, folder)), default=0)
    touch(spark, f"{folder}/{MARKERS}/{last + 1:08d}.{'adds' if adds else 'replaces'}.{run}")


def _markers(spark: SparkSession, folder: str) -> list[re.Match]:
    names = [path.rsplit("/", 1)[-1] for path, _ in list_files(spark, f"{folder}/{MARKERS}")]
    return [m for name in sorted(names) if (m := MARKER.fullmatch(name))]


def visible_runs(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the runs that readers of ``folder`` see, the oldest first."""
    runs: list[str] = []
    for marker in _markers(spark, folder):
        runs = [*(runs if marker[2] == "adds" else []), f"{folder}/{marker[3]}"]
    return runs


def json_envelope_sink(batches: DataFrame, root: str, run: str) -> DataFrame:
    """Writes ``tmdb_fmovies_<batch_no>.json`` files to the dated raw folders of a run.

    ``batches`` has ``load_date``, ``batch_no`` and ``text``.  Nothing is visible before
    :func:`finish_run`.  The files are written when the result (``name, path``) is read.
    """
    date = F.date_format("load_date", "yyyy/MM/dd")
    name = F.format_string(f"%s/{run}/tmdb_fmovies_%d.json", date, F.col("batch_no").cast("int"))
    return write_text_files(batches.select(name.alias("name"), F.col("text").alias("content")), layout.raw_json_root(root))


def publish_batches(batches: DataFrame, root: str, dates: Iterable, adds: bool = False) -> list[str]:
    """Writes ``batches`` as one run and makes it visible in the raw folder of each of
    ``dates``, also of those without batches.  Returns the paths of the files."""
    spark, run = batches.sparkSession, uuid.uuid4().hex
    paths = [row.path for row in json_envelope_sink(batches, root, run).select("path").collect()]
    for date in dates:
        finish_run(spark, layout.raw_json_dir(root, date), run, adds)
    return paths


def published_files(spark: SparkSession, root: str, dates: Iterable) -> DataFrame:
    """``file_path, content`` of all files that readers of ``dates`` see."""
    folders = [run for date in dates for run in visible_runs(spark, layout.raw_json_dir(root, date))]
    folders = [f for f in folders if list_files(spark, f)]
    if not folders:
        return spark.createDataFrame([], "file_path string, content string")
    return spark.read.text(folders, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
