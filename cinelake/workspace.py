"""Where jobs keep their durable intermediate data.

Jobs that write a lake, cut a long lineage or keep streaming state need a
folder every executor can reach.  On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; it is read from the session and never replaced.
Only when the session has none (a local run or a test) is a fresh local folder
created and registered as the checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="cinelake-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of ``name``."""
    return f"{checkpoint_dir(spark)}/cinelake/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Cuts the lineage like :func:`cut_lineage`, but compressed and columnar, so
    later steps read only the columns they need and know the table's size.
    ``options`` are those of Spark's Parquet writer.
    """
    path = scratch(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
