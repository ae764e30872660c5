"""Shards keep groups together, are as even as an exhaustive search allows, and number their rows without gaps."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import sharding


def smallest_largest_shard(sizes, shards):
    """Exhaustive minimum over all contiguous partitions."""
    least = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        least = [0] + [
            min(max(least[i], sum(sizes[i:j])) for i in range(j)) for j in range(1, len(sizes) + 1)
        ]
    return least[-1]


@pytest.mark.parametrize("shards", [1, 3, 7, 16])
def test_largest_shard_is_as_small_as_possible(spark, shards):
    # Made up for the test: a null group, one group with a third of all rows, and groups of very uneven size.
    groups = [None, *["copy"] * 30, *[f"text {i % 37}" for i in range(60)]]
    rows = [(i, g, 1 + (i * i) % 97) for i, g in enumerate(groups)] + [(5, "copy", 26)] * 2
    df = spark.createDataFrame(rows, "number long, place string, size long").withColumn("slot", F.lit("old"))
    got = sharding.assign_shards(df, group="place", size="size", shards=shards).collect()
    assert Counter((r["number"], r["place"], r["size"]) for r in got) == Counter(rows)

    shard_of, size_of, slots = {}, Counter(), defaultdict(list)
    for r in got:
        assert shard_of.setdefault(r["place"], r["shard"]) == r["shard"]
        size_of[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(shard_of.values()) <= set(range(shards))

    hashes = df.groupBy("place").agg(F.sum("size").alias("size")).select(F.xxhash64("place").alias("hash"), "size")
    ordered = [r["size"] for r in sorted(hashes.collect(), key=lambda r: r["hash"] % 2**64)]
    assert max(size_of.values()) == smallest_largest_shard(ordered, shards)


def test_shards_of_an_empty_table(spark):
    got = sharding.assign_shards(spark.createDataFrame([], "doc_id long, size int"), group="doc_id", size="size")
    assert got.columns == ["doc_id", "size", "shard", "slot"]
    assert got.collect() == []


def test_number_of_shards_is_limited(spark):
    with pytest.raises(ValueError):
        sharding.assign_shards(spark.range(3), group="id", size="id", shards=sharding.MAX_SHARDS + 1)
