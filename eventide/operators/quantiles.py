"""Exact percentiles per group without holding a group in one task.

Exact linear-interpolated percentiles need the values at two ranks of each
group's sorted order. ``percentile`` keeps a map of every distinct value of a
group in one aggregation buffer, which a heavy group cannot afford. Here equal
values are counted first, which combines before the shuffle; the counts are
summed along the sorted values in blocks of similar size; and each wanted rank
picks the one value whose run of ranks holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import running, with_balanced_blocks


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: Column,
                      ps: Sequence[float]) -> DataFrame:
    """Percentiles ``ps`` of ``value`` per ``keys``: the value at position (n - 1) * p of the
    ascending values, interpolated linearly between the neighbouring ranks.

    Returns ``keys`` plus one column ``p_<i>`` per entry of ``ps`` (in order).
    Null values are ignored.
    """
    keys = list(keys)
    counts = (df.select(*keys, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    blocks = with_balanced_blocks(counts, keys, ["_v"])
    ranked = running(blocks, keys, ["_v"], F.col("_rblk"), [("_upto", "sum", F.col("_c"))])
    sizes = blocks.groupBy(*keys).agg(F.sum("_c").alias("_n"))

    def at_rank(rank: Column) -> Column:
        """The value that holds the 0-based ``rank``."""
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    def percentile(p: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(float(p))
        low, high = at_rank(F.floor(place)), at_rank(F.ceil(place))
        return low + F.max(place - F.floor(place)) * (high - low)

    return ranked.join(sizes, keys).groupBy(*keys).agg(*[percentile(p).alias(f"p_{i}") for i, p in enumerate(ps)])
