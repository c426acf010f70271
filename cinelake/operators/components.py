"""Connected components of an undirected graph by randomised contraction.

In each round every node points to the neighbour (or itself) that comes first
in a random order drawn anew, and links are redrawn between the nodes pointed
at.  Whatever the shape of the graph, also for one long chain, an expected
constant share of the nodes disappears, so about log(n) rounds are enough.  When
only a few thousand links are left, one task joins what they connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.workspace import stored


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _joined(links: DataFrame) -> DataFrame:
    """``node, to`` of few links, found by one task; ``to`` is the smallest node of each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for one, two in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                low, high = sorted((root(one), root(two)))
                parent[high] = low
        nodes = list(parent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], names=["node", "to"])

    return links.coalesce(1).mapInArrow(run, "node long, to long")


def connected_components(links: DataFrame, a: str = "a", b: str = "b", few: int = 10_000) -> DataFrame:
    """``node, component`` for every node with a link to another one.

    ``links`` holds two columns of whole numbers; its direction, repeated links
    and links of a node to itself do not matter.  ``component`` is one of the
    component's nodes.  Each round is written to the shared folder, so a lost
    executor costs one round at most.  The last ``few`` links are joined at once.
    """
    links = stored(_distinct_links(links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).dropna()), "links")
    rounds: list[DataFrame] = []
    while (left := links.count()) > few:
        order = lambda node: F.xxhash64(node, F.lit(len(rounds)))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("o"), F.col("b").alias("to"))).alias("n"))
        to = F.when(F.struct(order(F.col("a")).alias("o"), F.col("a").alias("to")) < F.col("n"), F.col("a")).otherwise(F.col("n.to"))
        pointers = stored(first.select(F.col("a").alias("node"), to.alias("to")), "pointers")
        ends = [pointers.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = stored(_distinct_links(moved), "links")
        rounds.append(pointers)
    if left:
        rounds.append(stored(_joined(links), "joined"))
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("to", "component")
    while rounds:
        later = found.select(F.col("node").alias("to"), "component")
        found = rounds.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
