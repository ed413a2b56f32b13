"""Removal of lines that many sites share, such as licences, menus and footers.

A line counts as boilerplate when documents of at least ``min_sites`` different
sites hold it. One HyperLogLog sketch per line, merged by Spark's partial
aggregation, estimates that spread for all lines at once; only lines whose
estimate lies near the threshold get an exact distinct count. The document with
the smallest id keeps its copy, so no line vanishes from the corpus, and a text
that was copied to many sites survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import SPACE, let, packed, saved
from eventide.sources.tables import read_table

#: Relative standard error of the sketches; estimates within four of them count as near the threshold.
SKETCH_ERROR = 0.1


def _line_key(line: Column) -> Column:
    """96 bits of two unrelated hashes stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.hash(line).alias("b"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(key, keeper) of every key that occurs on at least ``min_sites`` sites.

    ``lines`` has key, site and doc_id; keeper is the smallest doc_id.
    """
    near = 4 * SKETCH_ERROR * min_sites
    spread = (lines.groupBy("key")
              .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("keeper"))
              .filter(F.col("sites") >= min_sites - near))
    close = F.col("sites") <= min_sites + near
    exact = (lines.join(spread.filter(close).select("key"), "key", "left_semi")
             .groupBy("key").agg(F.count_distinct("site").alias("exact"))
             .filter(F.col("exact") >= min_sites).select("key"))
    return (spread.filter(~close).select("key", "keeper")
            .union(spread.filter(close).join(exact, "key", "left_semi").select("key", "keeper")))


def drop_boilerplate(docs: DataFrame, min_sites: int = 5, doc_id: str = "doc_id", text: str = "text",
                     site: str = "source", removed: str | None = None) -> DataFrame:
    """The documents without the lines that ``min_sites`` or more sites share.

    All columns and rows stay; only ``text`` changes, and ``removed``, if named,
    is added with the number of lines taken out. Lines without a word are never
    boilerplate. A null site is a site of its own. A null text stays null, a
    null doc_id never keeps a shared line that another document has. Rows that
    share a doc_id are one document: either all or none keep a line.
    """
    source = packed(docs, id=F.col(doc_id), text=F.col(text),
                    site=F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("")))
    lines = saved(source.select("id", "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                  .filter(F.col("line").rlike(f"[^{SPACE}]"))
                  .select(F.col("id").alias("doc_id"), "site", "at", _line_key(F.col("line")).alias("key")))
    shared = boilerplate_lines(lines, min_sites)
    drops = (lines.join(shared, "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("doc_id").agg(F.collect_set(F.struct("at", "key")).alias("drops")))
    cut = source.join(drops, source["id"].eqNullSafe(drops["doc_id"]), "left")

    def kept(parts: Column) -> Column:
        marked = F.transform(parts, lambda line, at: F.struct(at.alias("at"), _line_key(line).alias("key")))
        return F.transform(F.array_except(marked, F.col("drops")), lambda x: F.get(parts, x["at"]))

    slim = F.when(F.col("drops").isNull(), F.col("text")).otherwise(
        F.array_join(let(F.split("text", "\n"), kept), "\n"))
    columns = [slim.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias(removed))
    return cut.select(*columns)


def shared_lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table without lines that five or more sources share, and how many each lost."""
    return drop_boilerplate(read_table(spark, sf_dir, "documents"), removed="n_lines_removed")


def boilerplate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Corpus stage: the documents without lines that five or more sources share."""
    return drop_boilerplate(docs)
