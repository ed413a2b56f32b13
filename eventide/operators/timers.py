"""Event-time timers per key.

A key has at most one pending timer. Rows handled in order may cancel it and set a
new one; it fires when event time reaches it, before a row of that same time is
handled. What a row does is given as columns, so any rule that can be computed
from the rows before it can drive the timers.

After a row that cancels, nothing earlier matters. Such rows cut the history of a
key into independent runs, which are dealt out on their own: a key with a third
of all rows is spread over many tasks. A run is replayed as a stream, with one
timer in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import running


def fire_timers(rows: DataFrame, key: str, ts: str, seq: str, due: Column, cancels: Column, end: int,
                block: Column) -> DataFrame:
    """``(key, set_ts, fired_ts)`` for every timer that fires.

    ``due`` is the time for which a row sets a timer, or null; the row has no effect
    while another timer is pending, unless ``cancels`` clears that one first. Rows
    are handled in the order of (``ts``, ``seq``), which must not repeat within a
    key; rows without a key are left out. ``end`` is the event time reached after all
    rows, so none is later; timers still pending then fire if due by it. ``block`` cuts
    the order into pieces, as for :func:`eventide.operators.ordering.running`.
    """
    acting = rows.select(F.col(key).alias("key"), F.col(ts).alias("ts"), F.col(seq).alias("seq"), due.alias("due"),
                         F.coalesce(cancels, F.lit(False)).alias("cancels"), block.alias("block"))
    acting = acting.where("key IS NOT NULL AND (due IS NOT NULL OR cancels)")
    place = F.when(F.col("cancels"), F.struct("ts", "seq"))
    acting = running(acting, ["key"], ["ts", "seq"], F.col("block"), [("before", "max", place)], inclusive=False)
    # A row that cancels ends one run and starts the next.
    sets = acting.where("due IS NOT NULL").select("key", F.coalesce(place, "before").alias("run"), F.lit(False).alias("ends"),
                                                  "ts", "seq", "due")
    ends = acting.where("cancels").select("key", F.col("before").alias("run"), F.lit(True).alias("ends"), "ts", "seq", "due")
    runs = (sets.union(ends).select("key", "run.ts", "run.seq", "ends", F.col("ts").alias("at"), F.col("seq").alias("nth"), "due")
            .toDF("key", "run_ts", "run_seq", "ends", "at", "nth", "due"))
    order = ["key", "run_ts", "run_seq", "ends", "at", "nth"]
    return (runs.repartition("key", "run_ts", "run_seq").sortWithinPartitions(*order).drop("nth")
            .mapInArrow(_replay(end), f"key {rows.schema[key].dataType.simpleString()}, set_ts long, fired_ts long")
            .withColumnRenamed("key", key))


def _replay(end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Handle the rows of one run after another; each run starts without a timer."""
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = set_ts = due = kind = None
        for batch in batches:
            kind, fired = batch.schema.field("key").type, []
            for *now, ends, at, new_due in zip(*[c.to_pylist() for c in batch.columns]):
                if now != run:
                    if due is not None and due <= end:
                        fired.append((run[0], set_ts, due))
                    run, due = now, None
                if due is not None and due <= at:
                    fired.append((now[0], set_ts, due))
                    due = None
                if ends:
                    due = None
                elif due is None:
                    set_ts, due = at, new_due
            yield _batch(fired, kind)
        if due is not None and due <= end:
            yield _batch([(run[0], set_ts, due)], kind)
    return replay


def _batch(fired: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(*fired) if fired else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (key_type, pa.int64(), pa.int64()))],
                                      names=["key", "set_ts", "fired_ts"])
