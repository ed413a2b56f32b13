"""Reusable message-log and table-history operators.

Replay slices, id generation, snapshots of versioned histories, predicate
updates and changelog forms, each as a DataFrame transformation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_instant
from eventide.operators.ordering import block_by, number_rows, running

STRATEGIES = ("earliest", "latest", "offset", "shift", "time", "duration")


def replay_from(log: DataFrame, strategy: str, arg=None, partition: Sequence[str] = ("topic",
                                                                                   "queue_id"),
                offset: str = "queue_offset", ts: str = "store_ts",
                committed: DataFrame | None = None) -> DataFrame:
    """Slice a log from a start offset per partition, as a consumer reset would.

    ``earliest``: from the first offset; ``latest``: nothing before new data
    (an empty slice); ``offset``: from ``arg``; ``shift``: from the committed
    offset (``committed`` has the partition columns and ``committed_offset``)
    moved by ``arg``; ``time``: from the first offset stored at or after the
    timestamp ``arg``; ``duration``: from the first offset stored within
    ``arg`` (an interval string such as ``"1 hour"``) of the newest record.
    Start offsets are clamped to each partition's range.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    keys = list(partition)
    bounds = log.groupBy(*keys).agg(F.min(offset).alias("_first"),
                                    (F.max(offset) + 1).alias("_end"))
    if strategy == "earliest":
        starts = bounds.withColumn("_start", F.col("_first"))
    elif strategy == "latest":
        starts = bounds.withColumn("_start", F.col("_end"))
    elif strategy == "offset":
        starts = bounds.withColumn("_start", F.lit(arg).cast("long"))
    elif strategy == "shift":
        starts = bounds.join(committed.select(*keys, "committed_offset"), keys).withColumn(
            "_start", F.col("committed_offset") + F.lit(arg))
    else:
        if strategy == "time":
            since = utc_instant(arg)
            cut = log
        else:
            newest = log.agg(F.max(ts).alias("_newest"))
            cut = log.join(newest.hint("broadcast"), how="inner")
            since = F.col("_newest") - F.expr(f"INTERVAL {arg}")
        firsts = (cut.where(F.col(ts) >= since).groupBy(*keys)
                  .agg(F.min(offset).alias("_start")))
        starts = bounds.join(firsts, keys)
    starts = starts.withColumn("_start", F.least(F.greatest("_start", "_first"), "_end"))
    return (log.join(starts.select(*keys, "_start"), keys)
            .where(F.col(offset) >= F.col("_start")).drop("_start"))


def snowflake_ids(df: DataFrame, ts: str, worker: Column, tie: Sequence[str],
                  epoch_ms: int = 0) -> DataFrame:
    """64-bit ids of 41 time bits (ms since ``epoch_ms``), 10 worker bits and 12 sequence bits.

    The sequence numbers rows of the same millisecond and worker in ``tie``
    order. Beyond 4096 of them the surplus moves on to the next free millisecond,
    as a generator that has to wait would do.
    """
    ms = (F.unix_micros(F.col(ts)) / 1000).cast("long") - F.lit(epoch_ms)
    tagged = df.withColumn("_ms", ms).withColumn("_worker", F.pmod(worker, F.lit(1024)))
    order, hour = ["_ms", *tie], block_by("_ms", 3_600_000)
    numbered = number_rows(tagged, ["_worker"], order, hour, "_n")
    # A row's slot is its own millisecond's first one or the one after the previous row's.
    led = running(numbered, ["_worker"], order, hour, [("_lead", "max", F.col("_ms") * 4096 - F.col("_n"))])
    slot = F.col("_lead") + F.col("_n")
    value = (F.shiftleft(F.shiftright(slot, 12), 22) + F.shiftleft(F.col("_worker").cast("long"), 12)
             + slot.bitwiseAND(4095))
    return led.withColumn("id", value).drop("_ms", "_worker", "_n", "_lead")


def snapshot_as_of(history: DataFrame, key: Sequence[str], version: str, as_of,
                   in_flight: Sequence = (), deleted: str | None = None) -> DataFrame:
    """The newest visible version of each row: versions up to ``as_of``, skipping in-flight ones.

    With ``deleted``, a row whose newest visible version is a deletion is left out.
    """
    visible = history.where((F.col(version) <= F.lit(as_of))
                            & ~F.col(version).isin(*in_flight) if in_flight
                            else F.col(version) <= F.lit(as_of))
    cols = [c for c in history.columns if c not in key]
    newest = (visible.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r"))
              .select(*key, "_r.*"))
    return newest.where(~F.coalesce(F.col(deleted), F.lit(False))).drop(deleted) if deleted \
        else newest


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``cond`` (a null condition matches nothing)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows matching ``cond`` (a null condition matches nothing)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def upsert_changelog(retract_log: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Fold a retract changelog into upsert form: the latest insertion per key."""
    adds = retract_log.where(F.col("is_add"))
    cols = [c for c in adds.columns if c not in key and c != "is_add"]
    return (adds.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(*key, "_r.*"))
