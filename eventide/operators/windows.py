"""Event-time windows and per-group rankings.

Sliding windows copy each row into size / slide windows. When keys repeat
within a slide-sized *pane*, counting per (key, pane) first and expanding the
pane counts is exact and much cheaper: the expansion multiplies pane counts,
not raw rows, and the partial aggregation before the shuffle absorbs hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order``, numbered from 1.

    ``row_number`` with a ``<= n`` filter lets Spark insert a partial group
    limit before the shuffle, so each task sends at most n rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def contending_panes(panes: DataFrame, keys: Sequence[str], pane: str, cnt: str, reach: int, n: int) -> DataFrame:
    """The pane counts without those that cannot lead to one of the ``n`` highest counts of any sliding window.

    ``panes`` has one row per pane and key; windows that share a pane lie within ``reach`` of it. A window holds
    all that its panes hold, so its n-th highest count is at least the n-th highest of each pane. A key that has
    fewer than that in the whole reach of a pane can do without its count there. Keys that tie are kept.

    The n-th highest counts are broadcast: one row per pane of time, however many rows and keys there are.
    """
    highest_first = Window.partitionBy(pane).orderBy(F.desc(cnt))
    nth_highest = (panes.groupBy(pane, cnt).agg(F.count(F.lit(1)).alias("_keys"))
                   .withColumn("_upto", F.sum("_keys").over(highest_first)).where(F.col("_upto") >= n)
                   .groupBy(F.col(pane).alias("_at")).agg(F.max(cnt).alias("_nth")))
    around = Window.partitionBy(*keys).orderBy(pane).rangeBetween(-reach, reach)
    # A null-safe join adds no filter on its key, so both sides can read one shuffle of the panes.
    return (panes.withColumn("_around", F.sum(cnt).over(around))
            .join(F.broadcast(nth_highest), F.col(pane).eqNullSafe(F.col("_at")), "left")
            .where(F.col("_nth").isNull() | (F.col("_around") >= F.col("_nth"))).drop("_around", "_at", "_nth"))


def sliding_pane_counts(df: DataFrame, keys: Sequence[str], ts_seconds: Column, size_s: int,
                        slide_s: int, first_window: Column | None = None, best: int | None = None) -> DataFrame:
    """Counts per (window_end, *keys) for epoch-aligned sliding windows [start, end).

    ``ts_seconds`` is event time in epoch seconds (long). The result has
    ``window_end`` in epoch seconds and ``cnt``. With ``first_window`` (an int
    column 0 to size/slide - 1) a row skips that many of its earliest windows,
    which is how rows that arrived late for some windows are handled.

    A caller that ranks the counts and keeps ``best`` of each window says so; then
    most of the others are never made. What remains of them may be too low.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    if best is not None and first_window is not None:
        raise ValueError("rows that skip windows cannot be screened for the best counts")
    per = size_s // slide_s
    pane = F.floor(ts_seconds / F.lit(slide_s)).cast("long")
    skip = first_window if first_window is not None else F.lit(0)
    panes = (df.select(*keys, pane.alias("_pane"), skip.cast("int").alias("_skip"))
             .groupBy("_pane", "_skip", *keys).agg(F.count(F.lit(1)).alias("_c")))
    if best is not None:
        panes = contending_panes(panes, keys, "_pane", "_c", per - 1, best)
    # A row in pane p belongs to windows ending at panes p+1 .. p+per; the
    # earliest-ending one is the first to close, so skipping drops from there.
    expanded = panes.where(F.col("_skip") < per).select(
        *keys, "_c",
        F.explode(F.sequence(F.col("_skip") + 1, F.lit(per))).alias("_i"), "_pane")
    # Counting by (window_end, key) rather than partitioning by window first keeps
    # the partial aggregation before the shuffle, and a following per-window
    # top-n gets its partial group limit, so no task ever holds a whole window.
    by_window = expanded.withColumn("window_end", (F.col("_pane") + F.col("_i")) * slide_s)
    return by_window.groupBy("window_end", *keys).agg(F.sum("_c").alias("cnt"))


def windows_of_panes(panes: DataFrame, keys: Sequence[str], size_s: int, slide_s: int) -> DataFrame:
    """Counts per (window_end, *keys) from the counts ``cnt`` of slides that end at ``pane_end`` (epoch seconds).

    Slides are dealt out by key before each is copied into its windows, so the copies are summed where they
    are made and never shuffled. A key has one row per slide, however often it was counted.
    """
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nth = F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1)))
    return (panes.repartition(parts, *keys).select(*keys, "cnt", "pane_end", nth.alias("_i"))
            .groupBy(*keys, (F.col("pane_end") + F.col("_i") * slide_s).alias("window_end")).agg(F.sum("cnt").alias("cnt")))


def window_apply(df: DataFrame, keys: Sequence[str], ts_seconds: Column, size_s: int, fn,
                 schema) -> DataFrame:
    """Run ``fn(pandas rows) -> pandas rows`` over all rows of each (key, tumbling window).

    For results no built-in aggregate expresses; each group is one key's rows
    of one window, so its size is bounded by the window length.
    """
    start = tumbling_start(ts_seconds, size_s)
    return df.withColumn("window_start", start).groupBy(*keys, "window_start").applyInPandas(
        fn, schema)


def partition_map(df: DataFrame, fn, schema, setup=None, teardown=None) -> DataFrame:
    """Map batches of each partition with per-task set-up and tear-down.

    ``setup(partition_id)`` runs once per task and its result is passed to
    ``fn(resource, pandas batch)``; ``teardown(resource)`` runs when the task's
    input is exhausted.
    """
    def run(batches):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        resource = setup(ctx.partitionId() if ctx else 0) if setup else None
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown:
                teardown(resource)
    return df.mapInPandas(run, schema)


def tumbling_start(ts_seconds: Column, size_s: int) -> Column:
    """Epoch-aligned start (seconds) of the tumbling window holding the time."""
    return (F.floor(ts_seconds / F.lit(size_s)) * size_s).cast("long")
