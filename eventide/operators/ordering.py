"""Order-dependent computations that stay parallel when one key is huge.

Many jobs need a value that depends on everything *before* a row in some order:
a row number per sensor, the previous reading, a running maximum, or the
watermark (largest event time among earlier arrivals). A plain
``Window.partitionBy(key).orderBy(...)`` puts a whole key in one task, and a
global order puts the whole table in one task. Both fail when one key holds a
third of the data.

``running`` splits the order into *blocks* (ranges of the first order column),
folds each (key, block) separately, folds the small table of block summaries
to get each block's carry-in, and combines. Every window therefore sees at
most one block of one key, and the summary table has one row per (key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOLDS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def _combine(kind: str, carry: Column, inner: Column) -> Column:
    if kind in ("sum", "count"):
        if kind == "count":
            return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
        return F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    if kind == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def block_by(col: str, width: int) -> Column:
    """Blocks of ``width`` consecutive values of an integral order column."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
            specs: Sequence[tuple[str, str, Column]], inclusive: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``specs`` is a list of ``(out_name, kind, column)`` with kind one of sum,
    count, max, min. With ``inclusive`` the frame ends at the current row,
    otherwise just before it. ``block`` must not decrease as the order grows.
    ``order`` must be a total order within each key (ties would make a running
    frame ambiguous).
    """
    keys = list(keys)
    pk = keys + ["_blk"]
    tagged = df.withColumn("_blk", block)
    for name, _kind, column in specs:
        tagged = tagged.withColumn(f"_v_{name}", column)

    summary = tagged.groupBy(*pk).agg(
        *[_FOLDS[kind](f"_v_{name}").alias(f"_b_{name}") for name, kind, _ in specs])
    by_key = Window.partitionBy(*keys) if keys else Window
    before = by_key.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_fold = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    carry = summary.select(
        *pk, *[carry_fold[kind](f"_b_{name}").over(before).alias(f"_c_{name}")
               for name, kind, _ in specs])

    joined = tagged.join(carry, pk, "left")
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*pk).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = joined
    for name, kind, _ in specs:
        inner = _FOLDS[kind](f"_v_{name}").over(inside)
        out = out.withColumn(name, _combine(kind, F.col(f"_c_{name}"), inner))
    drop = ["_blk"] + [f"_v_{n}" for n, _, _ in specs] + [f"_c_{n}" for n, _, _ in specs]
    return out.drop(*drop)


def with_balanced_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                         parts: int | None = None, name: str = "_rblk") -> DataFrame:
    """Add a block column from range partitioning on (keys, order).

    Range partitioning samples the data, so blocks hold similar numbers of
    rows even when the order values are skewed (a busy hour, a hot key);
    within a key the partition number never decreases along the order, which
    is what :func:`running` needs of a block. The sample, and so the block of
    a row, could differ if the plan were evaluated twice, and :func:`running`
    reads its input twice; the result is therefore checkpointed (written once
    to the session's checkpoint folder) before it is used.
    """
    from eventide.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys, *order).withColumn(name, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                name: str = "n") -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    return running(df, keys, order, block, [(name, "count", F.lit(1))])


def watermark_before(df: DataFrame, arrival: str, event_ts: Column, delay: int,
                     block_width: int = 1 << 20, name: str = "wm") -> DataFrame:
    """Largest event time among strictly earlier arrivals, minus ``delay``.

    This is the watermark a streaming job would hold just before the row
    arrives; null before the first row (minus infinity). ``event_ts`` is in
    epoch seconds and so is the result.
    """
    out = running(df, [], [arrival], block_by(arrival, block_width),
                  [("_maxts", "max", event_ts)], inclusive=False)
    return out.withColumn(name, F.col("_maxts") - F.lit(delay)).drop("_maxts")
