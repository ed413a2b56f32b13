"""Ranking the sliding windows of a stream, once each, when they close.

Spark cannot run ``row_number`` on a stream, and collecting every key of a
window into one array does not bound memory. Instead the stream counts each key
per slide in ``append`` mode, so a slide's counts are emitted exactly once,
complete, in the micro-batch where the watermark passes its end. They are stored
under their ``batch_id``. The windows that end with these slides are then summed
and ranked by the same batch operators as in the batch job (a replayed batch
overwrites itself). So the state holds a count once, not once for each window.

A stream that ends leaves windows open, as no later event moves the watermark.
:func:`rank_to_the_end` therefore sends one last row from a second source, whose
time lies beyond every window. It is never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import contending_panes, top_n_per_group, windows_of_panes
from eventide.streaming.stateful import rocksdb_state

EVENTS = "key long, counts boolean, ts long"
PANES = "pane_end long, key long, cnt long, batch_id long"


def ranked_windows_sink(root: str, size_s: int, slide_s: int, n: int):
    """``foreachBatch`` function that stores the closed slides of a micro-batch and ranks the windows closed with them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        def store(rows: DataFrame, name: str) -> None:
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/{name}"))
        store(batch, "panes")
        panes = batch.sparkSession.read.schema(PANES).parquet(f"{root}/panes").where(F.col("batch_id") <= batch_id)
        earlier = F.col("batch_id") < batch_id
        before, now = panes.agg(F.max(F.when(earlier, F.col("pane_end"))), F.max(F.when(~earlier, F.col("pane_end")))).first()
        before = -(1 << 62) if before is None else before
        now = before if now is None else now
        counted = panes.where((F.col("cnt") > 0) & (F.col("pane_end") > before - size_s))
        contending = contending_panes(counted, ["key"], "pane_end", "cnt", size_s - slide_s, n)
        closed = windows_of_panes(contending, ["key"], size_s, slide_s).where(
            (F.col("window_end") > before) & (F.col("window_end") <= now))
        ranked = top_n_per_group(closed, ["window_end"], [F.col("cnt").desc(), F.col("key").asc()], n)
        store(ranked.select((F.col("window_end") * 1000).alias("window_end"), "key", "cnt", F.col("rank").cast("int")), "ranked")
    return write


def closed_pane_counts(events: DataFrame, delay_s: int, slide_s: int) -> DataFrame:
    """Streaming ``(pane_end, key, cnt)`` of the rows that count in each slide, once it has closed.

    Rows more than ``delay_s`` behind the latest event time are dropped as late.
    Each row also leaves a count of 0 in the slide that closes once the row has been
    seen. So the latest slide emitted tells how far event time has come, also when
    nothing was counted there.
    """
    seen = F.struct(F.lit(None).cast("long").alias("key"), F.lit(False).alias("counts"),
                    (F.col("ts") - delay_s - slide_s).alias("ts"))
    rows = events.select(F.explode(F.array(F.struct("key", "counts", "ts"), seen)).alias("e")).select("e.*")
    timed = rows.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", f"{delay_s} seconds")
    return (timed.groupBy(F.window("event_time", f"{slide_s} seconds").alias("pane"), F.when(F.col("counts"), F.col("key")).alias("key"))
            .agg(F.count_if("counts").alias("cnt")).select(F.unix_seconds("pane.end").alias("pane_end"), "key", "cnt"))


def rank_windows(events: DataFrame, root: str, delay_s: int, size_s: int, slide_s: int, n: int) -> None:
    """Rank what the stream ``events`` (see EVENTS) holds now, and write it below ``root``; a later call goes on from there."""
    last = events.sparkSession.readStream.schema(EVENTS).parquet(f"{root}/end")
    counts = closed_pane_counts(events.union(last), delay_s, slide_s)
    with rocksdb_state(events.sparkSession):
        query = (counts.writeStream.outputMode("append").option("checkpointLocation", f"{root}/checkpoint")
                 .foreachBatch(ranked_windows_sink(root, size_s, slide_s, n)).trigger(availableNow=True).start())
    query.awaitTermination()


def rank_to_the_end(events: DataFrame, root: str, last_ts: int, delay_s: int, size_s: int = 3600, slide_s: int = 300,
                    n: int = 5) -> DataFrame:
    """``(window_end ms, key, cnt, rank)``: the final ranking of every window of a stream that ends.

    ``events`` is a stream with the columns of EVENTS whose latest row has the time
    ``last_ts``. Its rows may come up to ``delay_s`` late, in any order.
    """
    spark = events.sparkSession
    spark.createDataFrame([], EVENTS).write.mode("ignore").parquet(f"{root}/end")
    rank_windows(events, root, delay_s, size_s, slide_s, n)
    beyond = last_ts + delay_s + 2 * (size_s + slide_s)
    spark.createDataFrame([(None, False, beyond)], EVENTS).write.mode("append").parquet(f"{root}/end")
    rank_windows(events, root, delay_s, size_s, slide_s, n)
    return spark.read.schema("window_end long, key long, cnt long, rank int").parquet(f"{root}/ranked")
