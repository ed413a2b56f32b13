"""Bucketing aggregations: named ranges, named predicates, histograms, top terms.

Range and predicate buckets are evaluated as conditional counts in a single
aggregation pass (one partial aggregate per task, one tiny final merge), then
turned into one row per bucket. Buckets are parameters, so they never grow
with the data and every bucket is reported even when empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_buckets(df: DataFrame, buckets: Sequence[tuple[str, Column]],
                        metrics: dict[str, tuple[str, Column]] | None = None,
                        key_col: str = "bucket") -> DataFrame:
    """One row per named predicate: ``doc_count`` and optional metrics of its rows.

    ``metrics`` maps an output name to ``(kind, column)`` with kind ``avg``,
    ``sum``, ``min`` or ``max``. Buckets may overlap. A null predicate is false.
    """
    metrics = metrics or {}
    fns = {"avg": F.avg, "sum": F.sum, "min": F.min, "max": F.max}
    aggs = []
    for i, (_, cond) in enumerate(buckets):
        hit = F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(hit).alias(f"_n{i}"))
        for m, (kind, col) in metrics.items():
            aggs.append(fns[kind](F.when(hit, col)).alias(f"_{m}{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias(key_col), F.col(f"_n{i}").alias("doc_count"),
                 *[F.col(f"_{m}{i}").alias(m) for m in metrics])
        for i, (name, _) in enumerate(buckets)])
    return one.select(F.inline(rows))


def range_buckets(df: DataFrame, value: Column, ranges: Sequence[tuple[str, object, object]],
                  metrics: dict[str, tuple[str, Column]] | None = None,
                  key_col: str = "range_key") -> DataFrame:
    """Counts per ``(key, from, to)`` range, ``from`` inclusive and ``to`` exclusive.

    ``None`` leaves an end open. Ranges may overlap and empty ones stay.
    """
    preds = []
    for key, lo, hi in ranges:
        cond = value.isNotNull()
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        preds.append((key, cond))
    return conditional_buckets(df, preds, metrics, key_col=key_col)


def histogram(df: DataFrame, bucket: Column, interval: int,
              metrics: dict[str, Column] | None = None, bucket_col: str = "bucket") -> DataFrame:
    """Fixed-width buckets from the lowest to the highest occupied one, gaps as zero rows.

    ``bucket`` is the integral lower bound of each row's bucket. The filled
    range comes from one row of min/max, so the gap fill is a range generated
    from two numbers and joined back on the bucket.
    """
    metrics = metrics or {}
    counted = (df.where(bucket.isNotNull()).groupBy(bucket.alias(bucket_col))
               .agg(F.count(F.lit(1)).alias("doc_count"),
                    *[col.alias(name) for name, col in metrics.items()]))
    bounds = counted.agg(F.min(bucket_col).alias("lo"), F.max(bucket_col).alias("hi"))
    all_buckets = bounds.select(
        F.explode(F.sequence("lo", "hi", F.lit(interval).cast(counted.schema[bucket_col].dataType)))
        .alias(bucket_col))
    return (all_buckets.join(counted, bucket_col, "left")
            .select(bucket_col, F.coalesce("doc_count", F.lit(0)).alias("doc_count"),
                    *metrics.keys()))


def terms_buckets(df: DataFrame, field: str, size: int, metrics: dict[str, Column] | None = None,
                  key_col: str | None = None) -> DataFrame:
    """The ``size`` most frequent values with metrics, plus the count left over.

    Ties rank by value. ``other_doc_count`` is the number of rows whose value
    fell outside the kept buckets (null values make no bucket).
    """
    metrics = metrics or {}
    key_col = key_col or field
    counted = (df.where(F.col(field).isNotNull()).groupBy(F.col(field).alias(key_col))
               .agg(F.count(F.lit(1)).alias("doc_count"),
                    *[col.alias(name) for name, col in metrics.items()]))
    order = [F.col("doc_count").desc(), F.col(key_col).asc()]
    # orderBy + limit is a distributed top-k; only ``size`` rows get ranked.
    kept = counted.orderBy(*order).limit(size).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    totals = counted.agg(F.sum("doc_count").alias("_total")).withColumn("_one", F.lit(1))
    kept_total = kept.agg(F.sum("doc_count").alias("_kept")).withColumn("_one", F.lit(1))
    other = totals.join(kept_total, "_one").select(
        "_one", (F.col("_total") - F.coalesce("_kept", F.lit(0))).alias("other_doc_count"))
    return kept.withColumn("_one", F.lit(1)).join(other, "_one").drop("_one")
