"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Budgets above a source's size are met by whole
epochs first; what is left is a fraction of one more epoch, filled by
Efraimidis-Spirakis sampling: each document draws an exponential key divided by
its quality weight, and the documents with the smallest keys are taken until
their words add up to the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.batches import map_texts
from eventide.llm.columns import beside, packed, saved
from eventide.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
#: Ranges of the sampling key that are summed up before any sorting.
BLOCKS = 4096


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with size (words) and quality (1 for plain text, down to 0.5 for symbols only) for its text."""
    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        sizes = np.array([len((t or b"").split()) for t in texts], np.int64)
        signs = np.array([len(t or b"") - len((t or b"").translate(None, b"#*$%&|<>")) for t in texts], np.int64)
        return [pa.array(sizes), pa.array(1 - 0.5 * np.minimum(1, signs / np.maximum(1, sizes)))]

    return map_texts(docs, compute, [T.StructField("size", T.LongType()), T.StructField("quality", T.DoubleType())])


def word_budgets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sources`` (one row each: source, source_size) with the column target.

    The budgets add up to ``share`` of all words, in proportion to the weights,
    but none exceeds ``most_epochs`` times its source; what a full source cannot
    take goes to the others by weight. That is one water level for all: sources
    sorted by cap per weight fill up until the level that shares out the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights) + 1),
        "cap": most_epochs * F.col("source_size").cast("double")})
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("weight", "cap", "level"))


def _position(doc_id: Column, text: Column, quality: Column, seed: int) -> Column:
    """The sampling key -ln(u) / quality on a scale from 0 to 1; u depends on seed, id and text alone."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(1 << 53)
    return 1 - F.exp(F.ln(u) / quality)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS,
        seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Columns: doc_id, hash (of the text), source, size, source_size, target and
    copies. Every row counts for itself, also repeated ones. A null
    source is a source; a null text has no words. Whole documents are taken, so
    a source misses its target by half a document at most.

    No source is sorted as a whole: words are summed per range of the sampling
    key, and only the range in which the budget runs out is put in order.
    """
    measured = _sized(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("hash"),
        F.col(text).alias("text")))
    place = _position(F.col("doc_id"), F.col("hash"), F.col("quality"), seed)
    slim = saved(measured.select("doc_id", "source", "hash", "size", place.alias("place"))
                 .withColumn("block", F.floor(F.col("place") * BLOCKS)))
    blocks = slim.groupBy("source", "block").agg(F.sum("size").alias("words"))
    budgets = (word_budgets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")),
                            weights, share, most_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    last = (blocks.withColumn("so_far", so_far).alias("b")
            .join(budgets.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
            .filter("so_far > rest").groupBy("b.source")
            .agg(F.min_by(F.struct("b.block", (F.col("so_far") - F.col("words")).alias("before")), "b.block").alias("l"))
            .select(F.col("source").alias("last_source"), "l.*"))
    plan = saved(budgets.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
                 .select(F.col("source").alias("of"), "source_size", "target", "epochs", "rest",
                         F.col("block").alias("last_block"), "before"))
    planned = slim.join(beside(plan), F.col("source").eqNullSafe(F.col("of")))
    running = F.sum("size").over(Window.partitionBy("source", "block").orderBy("place", "doc_id", "hash")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    edge = (planned.filter("block = last_block")
            .withColumn("more", (F.col("before") + running - F.col("size") / 2 < F.col("rest")).cast("int")))
    sure = planned.filter("block != last_block or last_block is null").withColumn(
        "more", ((F.col("rest") > 0) & F.coalesce(F.col("block") < F.col("last_block"), F.lit(False))).cast("int"))
    return sure.unionByName(edge).select(
        "doc_id", "hash", "source", "size", "source_size", "target", (F.col("epochs") + F.col("more")).alias("copies"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    **options) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns; options as for :func:`mix`.

    Rows that share id, text and source are repeated equally often.
    """
    taken = (mix(docs, doc_id=doc_id, text=text, source=source, **options)
             .groupBy(F.struct("doc_id", "hash", "source").alias("key"))
             .agg(F.round(F.avg("copies")).cast("int").alias("copies")).filter("copies > 0"))
    key = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("hash"), F.col(source).alias("source"))
    return (packed(docs, key=key).join(taken, "key")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the ``documents`` table takes from each document."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Corpus stage: the documents, repeated or left out so that the sources meet their word budgets."""
    return mixed_documents(docs)
