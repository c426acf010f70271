"""A Parquet table kept as numbered versions, for merges without a table format.

Spark cannot overwrite a Parquet folder it is reading, so a merge writes the
next version ``v=<n>`` next to the current one.  A version counts only once
Spark's ``_SUCCESS`` marker is written, so a merge stopped midway leaves the
previous version current and a rerun rewrites the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-compatible URI)."""
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and size of every file below ``folder``, empty files included."""
    fs, p = _jvm_fs(spark, folder)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen()))
    return found


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that executors and Spark mean the same place by it."""
    fs, p = _jvm_fs(spark, path)
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _jvm_fs(spark, path)
    fs.create(p, True).close()


class VersionedTable:
    """A Parquet table at ``path`` whose current state is its highest committed version."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit() and is_committed(self.spark, f"{self.path}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int:
        versions = self._versions()
        return versions[-1] if versions else 0

    def version_path(self, n: int) -> str:
        return f"{self.path}/v={n:06d}"

    def read(self) -> DataFrame | None:
        """The current state, or an empty frame of ``schema`` (None without one)."""
        n = self.current_version()
        if n:
            return self.spark.read.parquet(self.version_path(n))
        if self.schema is not None:
            return self.spark.createDataFrame([], self.schema)
        return None

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        n = self.current_version() + 1
        df.write.mode("overwrite").parquet(self.version_path(n))
        return n
