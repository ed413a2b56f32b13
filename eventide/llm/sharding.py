"""Shards of nearly equal bytes that keep groups of equal texts whole.

Sizes are balanced by Karmarkar-Karp differencing: every item starts as a
partition of itself into one filled and many empty shards, and the two
partitions with the largest spread are combined again and again, the fullest
shard of one onto the emptiest of the other. Groups too small to matter alone
are first pooled into a fixed number of grains by hash, so the differencing sees
a bounded number of items at any scale.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.columns import saved
from eventide.sources.tables import read_table

SHARDS = 24
#: Grains per shard; a group above the mean grain is an item of its own.
GRAINS = 512
ROW_BYTES = 8
#: Rows per block when slots are numbered.
BLOCK_ROWS = 200_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by multi-way Karmarkar-Karp differencing."""
    heap = [(-size, i, [*[(0, [])] * (shards - 1), (size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        joined = sorted(((a + b, [x, y] if x and y else x or y)
                         for (a, x), (b, y) in zip(one, reversed(other))), key=lambda part: part[0])
        low = joined[0][0]
        heapq.heappush(heap, (low - joined[-1][0], i, [(total - low, items) for total, items in joined]))
    shard_of = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2] if heap else []):
        stack = [items]
        while stack:
            for item in stack.pop():
                if isinstance(item, int):
                    shard_of[item] = shard
                else:
                    stack.append(item)
    return shard_of


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    size is the text's UTF-8 bytes plus 8; equal texts share a shard, which may
    exceed the mean if one group alone does. A null text counts as empty. slot
    numbers a shard's rows from 0 without gaps.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole).alias("group")))
    pool = F.pmod("group", F.lit(shards * GRAINS))
    grain_bytes = (rows.agg(F.sum("size")).first()[0] or 0) / (shards * GRAINS)
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # At most shards * GRAINS groups can exceed the mean, and as many pools hold the others.
    items = (groups.withColumn("alone", F.col("size") > grain_bytes)
             .groupBy(F.when(F.col("alone"), F.col("group")).alias("group"), F.when(~F.col("alone"), pool).alias("pool"))
             .agg(F.sum("size").alias("size")).orderBy("pool", "group").collect())
    placed = difference([i["size"] for i in items], shards)
    table = docs.sparkSession.createDataFrame(
        [(i["group"], i["pool"], shard) for i, shard in zip(items, placed)], "own long, pool long, shard int")
    own = F.broadcast(table.filter("own is not null").select("own", F.col("shard").alias("own_shard")))
    pools = F.broadcast(table.filter("pool is not null").select("pool", F.col("shard").alias("pool_shard")))
    dealt = (rows.withColumn("pool", pool).join(own, F.col("group") == F.col("own"), "left").join(pools, "pool", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "pool_shard").alias("shard")))
    return number_slots(dealt)


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with slot: 0, 1, 2, ... within each shard, numbered in blocks so that no shard is one task."""
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    counts = blocked.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = counts.select("shard", "block", before.alias("start"))
    inner = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return (blocked.withColumn("inner", inner).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("start") + F.col("inner")).drop("block", "inner", "start"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table in 24 shards of nearly equal bytes."""
    return shard_by_bytes(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
