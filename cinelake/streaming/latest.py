"""Keep the latest version per key from a stream, whatever the arrival order.

A streaming aggregation keeps, per key, the greatest record by an ordering
(``max`` of a struct led by the ordering columns) in Spark's state store.
Each micro-batch emits only the keys whose winner changed (update mode) and
``foreachBatch`` writes them to a folder named by the batch id, replacing it
if the batch is replayed.  The current table is the greatest record per key
over those folders.  With the checkpoint, a restart resumes from the last
committed batch: nothing is lost and replays write the same folder again, so
nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.latest import pick_max


def start_latest_per_key(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Sequence[str],
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the query; returns the ``StreamingQuery``."""
    record = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c).alias(c) for c in payload])
    best = stream.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(record).alias("_best"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id:09d}")

    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, table_root: str, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The current table: the greatest record per key over all written batches."""
    deltas = spark.read.parquet(table_root)
    flat = deltas.select(key, *[F.col("_best")[f"_o{i}"].alias(f"_o{i}") for i in range(len(order))], *[F.col("_best")[c].alias(c) for c in payload])
    return pick_max(flat, [key], [f"_o{i}" for i in range(len(order))], list(payload))
