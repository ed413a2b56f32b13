"""Structured Streaming jobs whose output is a keyed table kept current by micro-batches.

The pattern used throughout: a streaming aggregation in ``update`` mode hands
each micro-batch's changed keys to ``foreachBatch``, which writes them into a
folder partitioned by ``batch_id``. Writing a batch overwrites only its own
partition, so a batch replayed after a failure replaces itself instead of
adding a copy; readers take each key's row from the newest batch. The query
checkpoint holds the source offsets and the aggregation state, so a stopped
job resumes where it left off without losing or doubling counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def upsert_batches_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's rows under ``batch_id``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   values: Sequence[str], written: DataFrame) -> DataFrame:
    """The current table: for each key, its values from the newest batch that touched it.

    ``written`` is the aggregate that fed the table; its schema also holds when no row came.
    """
    schema = T.StructType([*written.schema, T.StructField("batch_id", T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (stored.groupBy(*keys).agg(newest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def run_update_query(aggregated: DataFrame, sink_path: str, checkpoint: str,
                     once: bool = True, name: str | None = None):
    """Start an update-mode query feeding ``upsert_batches_sink``; wait when ``once``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batches_sink(sink_path)))
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
