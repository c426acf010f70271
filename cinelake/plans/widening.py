"""Movie documents as one table whose stored schema each load date may widen."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import layout
from cinelake.functions.paths import load_date_from_path
from cinelake.operators.documents import envelope_docs
from cinelake.plans.inferred import column_names, value_kind
from cinelake.sinks.versioned import VersionedTable, path_exists
from cinelake.sources import raw_table
from cinelake.workspace import scratch, stored

#: One row per load date: the kinds of values of each field up to that date in column
#: order, where the date's documents are, and the column types of those files.
STATE = "load_date date, fields array<struct<field: string, kinds: array<string>>>, folder string, written map<string, string>"
CHANGES = "load_date date, field string, type string, old_type string"
#: Column types of fields whose inner shape may change without touching the files.
NESTED = {"array": "variant", "object": "variant"}
#: Columns of the table and its folders beside the documents' own fields.
OWN = ["load_date", "load"]


def common_type(kinds: list[str]) -> str:
    """The one type that holds values of all ``kinds``."""
    if len(kinds) == 1:
        return kinds[0]
    return "double" if set(kinds) == {"bigint", "double"} else "string"


def columns_of(fields: list) -> dict[str, tuple[str, str]]:
    """Column name -> field and column type.  Names do not change when fields are added."""
    names = column_names([*OWN, *(f.field for f in fields)])[len(OWN) :]
    types = [common_type(f.kinds) for f in fields]
    return {name: (f.field, NESTED.get(t, t)) for name, f, t in zip(names, fields, types)}


def _state(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, layout.widened_schema(root), T.StructType.fromDDL(STATE))


def _loads(spark: SparkSession, root: str) -> list[Row]:
    return sorted(_state(spark, root).read().collect(), key=lambda load: load.load_date)


def add_loads(files: DataFrame, root: str) -> None:
    """Adds the load dates of ``files`` (``file_path, content``) that the table lacks.

    Only documents of new dates are read, unless they change the type of a stored field:
    then the earlier files that hold it are written again from ``files``.  A date before
    one already added has the later ones added anew.  Files outside a dated folder do not
    count.  The schema is stored last and names the files that belong to it, so that a
    run that stops early changes nothing for readers.
    """
    spark = files.sparkSession
    dated = files.withColumn("_date", load_date_from_path("file_path"))
    loads = _loads(spark, root)
    dates = sorted(r[0] for r in dated.select("_date").where("_date is not null").distinct().collect())
    new = set(dates) - {load.load_date for load in loads}
    if not new:
        return
    kept = [load for load in loads if load.load_date < min(new)]
    pending = [d for d in dates if d >= min(new)]

    def documents(of: list) -> DataFrame:
        docs = envelope_docs(dated.where(F.col("_date").isin(of)), T.VariantType())
        return docs.where(F.schema_of_variant("doc").startswith("OBJECT<")).select("load_date", F.col("doc").cast("map<string,variant>").alias("doc"))

    docs = stored(documents(pending), "new-documents")
    kinds = docs.select("load_date", F.explode("doc").alias("field", "value")).groupBy("load_date", "field")
    found = defaultdict(dict)
    for r in kinds.agg(F.array_sort(F.collect_set(value_kind("value"))).alias("kinds")).where("size(kinds) > 0").collect():
        found[r.load_date][r.field] = r.kinds  # one row per date and field name
    known = {f.field: f.kinds for f in kept[-1].fields} if kept else {}
    fields = {}
    for date in pending:
        for field in sorted(found[date]):
            known[field] = sorted({*known.get(field, []), *found[date][field]})
        fields[date] = [Row(field=f, kinds=k) for f, k in known.items()]

    columns = columns_of(fields[pending[-1]])
    written = {name: column_type for name, (_, column_type) in columns.items()}
    stale = [load.load_date for load in kept if any(written[name] != t for name, t in load.written.items())]
    everything = docs.unionByName(documents(stale)) if stale else docs

    def value(field: str, column_type: str) -> Column:
        found = F.col("doc")[F.lit(field)]
        return F.when(~F.is_variant_null(found), F.try_variant_get(found, "$", column_type))

    values = [value(*column).alias(name) for name, column in columns.items()]
    run = f"{layout.widened_documents(root)}/{uuid.uuid4().hex}"
    everything.select("load_date", F.col("load_date").alias("load"), *values).write.partitionBy("load").parquet(run)
    moved = lambda date, of: (date, of, f"{run}/load={date}", written)
    rows = [moved(load.load_date, load.fields) if load.load_date in stale else tuple(load) for load in kept]
    _state(spark, root).commit(spark.createDataFrame(rows + [moved(d, fields[d]) for d in pending], STATE))


def widened_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in the latest schema with their ``load_date``; absent fields are NULL."""
    loads = _loads(spark, root)
    columns = columns_of(loads[-1].fields) if loads else {}
    quoted = [f"`{name.replace('`', '``')}` {column_type}" for name, (_, column_type) in columns.items()]
    schema = T.StructType.fromDDL(", ".join(["load_date date", *quoted]))
    # A date without documents has no folder.
    folders = [load.folder for load in loads if path_exists(spark, load.folder)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """``load_date, field, type, old_type`` for every field that a load date added (no
    ``old_type``) or whose type it changed."""
    rows, before = [], {}
    for load in _loads(spark, root):
        types = {f.field: common_type(f.kinds) for f in load.fields}
        rows += [(load.load_date, f, t, before.get(f)) for f, t in types.items() if before.get(f) != t]
        before = types
    return spark.createDataFrame(rows, CHANGES)


def widen_document_schema(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Builds the table from all load dates but the last, then adds the last one to it as a
    later run would, and returns the schema's changes per load date."""
    root = root or scratch(spark, "widen_document_schema")
    files = raw_table(spark, tables_dir, "envelope_files")
    date = load_date_from_path("file_path")
    last = files.agg(F.max(date)).first()[0]
    add_loads(files.where(date < F.lit(last)), root)
    add_loads(files, root)
    return schema_changes(spark, root)
