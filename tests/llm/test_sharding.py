"""The curve's defining property, the shards' sizes, and how well files prune."""

from collections import Counter
from zlib import crc32

import pytest

from cinelake.llm import sharding


@pytest.mark.parametrize("bits,dimensions", [(1, 2), (3, 2), (2, 3), (4, 3), (2, 4)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(bits, dimensions):
    places = sharding.hilbert_places(bits, dimensions)
    assert sorted(places) == list(range(1 << bits * dimensions))
    cells = sorted(range(len(places)), key=places.__getitem__)
    axes = lambda cell: [cell >> bits * d & (1 << bits) - 1 for d in range(dimensions)]
    for a, b in zip(cells, cells[1:]):
        assert sum(abs(x - y) for x, y in zip(axes(a), axes(b))) == 1


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i % 700 or None, "é" * (i % 90) if i % 7 else None, ["en", "de", None][i % 3], f"s{i % 5}" if i % 2 else "hot", "x") for i in range(2003)]
    rows += [(1, "same", "en", "hot", "x")] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string").repartition(6)
    got = sharding.shard(docs).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(rows) and sorted(counts) == list(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for number, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == number) == list(range(n))
    for r in got:
        text = (r.text or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, crc32(text))
    assert sharding.shard(docs.limit(0)).count() == 0
    assert sharding.shard(docs.limit(3)).count() == 3


def test_sources_with_a_common_beginning_are_told_apart(spark):
    rows = [(i, "x" * (i * 7919 % 1000), "en", f"common_crawl_{2019 + i % 4}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Cut by size alone, every one of the 8 shards would hold all 4 sources.
    assert sharding.shard(docs).select("shard", "source").distinct().count() <= 20


def test_shards_cover_few_sources_and_languages(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sharding.write_shards(sharding.shard(docs), str(tmp_path / "shards"))
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert got.count() == docs.count()
    pairs = got.select("shard", "source", "lang").distinct().groupBy("shard").count()
    assert pairs.agg({"count": "avg"}).first()[0] < docs.select("source", "lang").distinct().count() / 2
