"""Shards against the laws they keep."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from blotter.llm.sharding import assign_shards

ROWS = "id long, text string, size string, shard string, slot int"


def shards_of(spark, rows, shards=4):
    table = spark.createDataFrame(rows, ROWS).select("id", "text", F.col("size").alias("other"))
    return assign_shards(table, F.coalesce("text", F.lit("")), F.length(F.coalesce("text", F.lit(""))) + 1, shards).collect()


def loads(found):
    sums = defaultdict(int)
    for r in found:
        sums[r.shard] += len(r.text or "") + 1
    return sums


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark):
    rows = [(i, f"text {i % 700} " + "x" * (i % 700 % 37), "s", "t", 0) for i in range(2000)] + [(None, None, None, None, None), (1, "", "s", "t", 0)]
    found = shards_of(spark, rows)
    assert len(found) == len(rows) and found[0].other in ("s", None)
    homes, slots = defaultdict(set), defaultdict(list)
    for r in found:
        homes[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(h) == 1 for h in homes.values())
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sums = loads(found).values()
    assert max(sums) - min(sums) < 0.03 * sum(sums)


def test_a_large_group_has_a_shard_to_itself(spark):
    found = shards_of(spark, [(i, "copy of one text", "s", "t", 0) for i in range(1000)] + [(i, f"text {i}", "s", "t", 0) for i in range(1200)])
    sums = sorted(loads(found).values())
    assert sums[-1] == 17_000 and len(sums) == 4 and sums[2] - sums[0] < 0.05 * sums[2]


def test_few_and_no_rows(spark):
    assert sorted(r.slot for r in shards_of(spark, [(1, "a", "s", "t", 0)] * 3)) == [0, 1, 2]
    table = spark.createDataFrame([], ROWS).select("id", "text")
    assert assign_shards(table, F.col("text"), F.length("text")).count() == 0
