"""File-system sources: folder inventories, generated streams and message topics."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def _list_folders(root: str):
    """A function that lists the folders of a batch, given by their paths below ``root``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(root)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                entries = files.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{folder}/{e.base_name}".lstrip("/") for e in entries], pa.string()),
                    pa.array([e.size if e.is_file else None for e in entries], pa.int64()),
                    pa.array([e.mtime_ns // 1000 for e in entries], pa.int64())], names=["path", "size", "micros"])
    return run


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """``(path, size, modified)`` of every file below a folder, at any depth; paths are relative to it.

    Executors list the folders of one depth side by side. Unlike Spark's own file
    sources, this shows empty files and names that begin with a dot or underscore.
    File contents are not read.
    """
    checkpoint_root(spark)
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        levels.append(folders.repartition("path").mapInArrow(_list_folders(path), "path string, size long, micros long").checkpoint())
        folders = levels[-1].where("size IS NULL").select("path")
    return reduce(DataFrame.union, levels).where("size IS NOT NULL").select(
        "path", "size", F.timestamp_micros("micros").alias("modified"))


def generated_stream(spark: SparkSession, rows_per_second: int = 1, seed: int = 42,
                     modulus: int = 100) -> DataFrame:
    """An endless stream of pseudo-random integers (rate source, seeded hash of the counter)."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select("timestamp", F.pmod(F.xxhash64(F.col("value"), F.lit(seed)), F.lit(modulus))
                    .alias("value")))


def read_kafka_topic(spark: SparkSession, servers: str, topics: str, pattern: bool = False,
                     csv_schema: str | None = None) -> DataFrame:
    """Subscribe to topics by name (comma-separated) or pattern; decode text or CSV payloads."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribePattern" if pattern else "subscribe", topics).load())
    out = raw.select(F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("payload"), "topic", "partition",
                     "offset", "timestamp")
    if csv_schema:
        out = out.withColumn("record", F.from_csv("payload", csv_schema))
    return out


def write_kafka_topic(df: DataFrame, servers: str, topic: str, key: str | None,
                      checkpoint: str):
    """Publish a stream's rows as CSV text payloads to a topic (exactly-once per checkpoint)."""
    value = F.to_csv(F.struct(*[c for c in df.columns if c != key]))
    cols = [value.alias("value")] + ([F.col(key).cast("string").alias("key")] if key else [])
    return (df.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
