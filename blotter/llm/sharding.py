"""Splitting a table into shards of near equal size that keep groups of rows together.

Groups are put in a fixed order and cut into contiguous runs. The cuts come
from the smallest shard size that still gives enough room, found by binary
search; whether a size is enough is checked by filling shards one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import materialize

SHARDS = 8
#: Groups are ordered by hash and share this many places at most, which bounds the list of sizes that is searched.
PLACES = 1 << 16

_GREEDY = """aggregate({sizes}, named_struct('used', 1L, 'sum', 0L, 'ends', cast(array() as array<int>)),
    (s, x) -> if(s.sum + x.size <= {capacity},
        named_struct('used', s.used, 'sum', s.sum + x.size, 'ends', s.ends),
        named_struct('used', s.used + 1L, 'sum', x.size, 'ends', concat(s.ends, array(x.place)))))"""


def _cut_points(places: DataFrame, shards: int) -> DataFrame:
    """One row: `own`, the places that fill a shard alone, and `ends`, the places at which each later shard begins.

    `places` has the columns place and size, at most PLACES rows. A place
    larger than an even share of what is left gets a shard of its own; all
    others are cut where the smallest feasible capacity fills up.
    """
    listed = places.agg(F.sort_array(F.collect_list(F.struct("place", F.col("size").cast("long").alias("size")))).alias("sizes"))
    alone = listed.withColumn("large", F.expr(f"slice(sort_array(transform(sizes, x -> struct(x.size, x.place)), false), 1, {shards})")).withColumn(
        "alone", F.expr(f"""aggregate(large,
            named_struct('rest', aggregate(sizes, 0L, (a, x) -> a + x.size), 'left', {shards}L, 'own', cast(array() as array<int>)),
            (s, x) -> if(s.left > 1 and x.size * s.left > s.rest,
                named_struct('rest', s.rest - x.size, 'left', s.left - 1L, 'own', concat(s.own, array(x.place))),
                s))"""))
    rest = alone.select("alone.own", "alone.left", "alone.rest", F.expr(
        "filter(sizes, x -> not array_contains(alone.own, x.place))").alias("sizes"))
    searched = rest.withColumn("range", F.expr("""named_struct(
        'low', greatest(coalesce(array_max(transform(sizes, x -> x.size)), 0L), ceil(rest / left)),
        'high', coalesce(array_max(transform(sizes, x -> x.size)), 0L) + ceil(rest / left))"""))
    enough = _GREEDY.format(sizes="sizes", capacity="floor((r.low + r.high) / 2)") + ".used <= left"
    found = searched.withColumn("capacity", F.expr(f"""aggregate(sequence(1, 64), range, (r, i) -> if(r.low >= r.high, r,
        if({enough}, named_struct('low', r.low, 'high', cast(floor((r.low + r.high) / 2) as bigint)),
            named_struct('low', cast(floor((r.low + r.high) / 2) + 1 as bigint), 'high', r.high)))).high"""))
    return found.select("own", F.expr(_GREEDY.format(sizes="sizes", capacity="capacity") + ".ends").alias("ends"), "capacity")


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """All columns of `rows` with `shard`, a number from 0, and `slot`, gapless from 0 in each shard.

    Rows with equal `group` values, nulls included, stay in one shard. Shard
    sizes are near equal unless a single group is larger than an even share;
    such a group has a shard to itself. An empty table stays empty.
    """
    placed = materialize(rows.withColumn("__size", size).withColumn(
        "__place", F.pmod(F.xxhash64(group), F.lit(PLACES)).cast("int")))
    cuts = _cut_points(placed.groupBy(F.col("__place").alias("place")).agg(F.sum("__size").alias("size")), shards).first()
    own, ends = list(cuts.own), list(cuts.ends)
    shard = F.lit(len(own))
    for end in ends:
        shard = shard + (F.col("__place") >= end).cast("int")
    for k, place in enumerate(own):
        shard = F.when(F.col("__place") == place, k).otherwise(shard)
    return _with_slots(placed.withColumn("shard", shard.cast("int"))).drop("__size", "__place")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0.

    Rows are counted per stored partition and shard; the sums of what comes
    before give each partition its first number, so no shard is numbered in
    one task. `rows` must come from stored data, whose partitions are fixed.
    """
    parted = rows.withColumn("__part", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id())
    counts = parted.groupBy("__part", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("__part", "shard", (F.sum("n").over(
        Window.partitionBy("shard").orderBy("__part")) - F.col("n")).alias("__before"))
    numbered = parted.withColumn("__rank", F.row_number().over(Window.partitionBy("__part", "shard").orderBy("__row")))
    return numbered.join(before, ["__part", "shard"]).withColumn(
        "slot", F.col("__before") + F.col("__rank") - 1).drop("__part", "__row", "__rank", "__before")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put the table documents into 8 shards of near equal bytes; equal texts share a shard."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))
    sharded = assign_shards(rows, F.col("text_hash"), F.col("size"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
