"""Counting jobs in the MapReduce style: word counts and per-phone traffic totals.

Both are one exchange: split or parse per row, partial aggregation in every
task (the combiner), then the final sum per key. A hot key (a common word or
a busy phone) is absorbed by the partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import split_words
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.sources.text import parse_traffic_lines
from eventide.streaming.views import latest_per_key, run_update_query


def traffic_totals_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-phone totals and the quarantine of rejected lines."""
    parsed, rejected = parse_traffic_lines(read_table(spark, data_dir, "traffic_lines"))
    totals = (parsed.groupBy("phone")
              .agg(F.sum("up").alias("up_flow"), F.sum("down").alias("down_flow"))
              .withColumn("sum_flow", F.col("up_flow") + F.col("down_flow")))
    return totals, rejected


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total upstream, downstream and combined bytes per phone.

    They are also written as text lines, and the rejected lines as a quarantine table.
    """
    root = work_dir(spark, "traffic_totals")
    totals, rejected = traffic_totals_tables(spark, data_dir)
    totals = totals.checkpoint()
    write_traffic_totals(totals, f"{root}/totals")
    rejected.write.parquet(f"{root}/quarantine")
    return totals


def write_traffic_totals(totals: DataFrame, path: str) -> None:
    """Write totals as text lines ``phone \\t up \\t down \\t sum``."""
    line = F.concat_ws("\t", "phone", F.col("up_flow").cast("string"),
                       F.col("down_flow").cast("string"), F.col("sum_flow").cast("string"))
    totals.select(line.alias("value")).write.mode("overwrite").text(path)


TRAFFIC_TOTALS_DUCKDB = r"""
WITH s AS (SELECT regexp_replace(line, '\t+$', '') AS l FROM traffic_lines),
p AS (SELECT CASE WHEN l = '' THEN [] ELSE string_split(l, chr(9)) END AS a FROM s),
f AS (SELECT a[2] AS phone, a[len(a) - 2] AS up, a[len(a) - 1] AS down FROM p WHERE len(a) >= 3)
SELECT phone, sum(up::BIGINT) AS up_flow, sum(down::BIGINT) AS down_flow,
       sum(up::BIGINT) + sum(down::BIGINT) AS sum_flow
FROM f WHERE regexp_full_match(up, '[0-9]+') AND regexp_full_match(down, '[0-9]+')
  AND TRY_CAST(up AS BIGINT) IS NOT NULL AND TRY_CAST(down AS BIGINT) IS NOT NULL
GROUP BY phone
"""


def count_words(texts: DataFrame, col: str) -> DataFrame:
    """Words are pieces between single spaces or newlines; empty pieces are not words."""
    words = texts.select(F.explode(split_words(F.col(col), " \n")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in all post bodies (case and punctuation kept)."""
    return count_words(read_table(spark, data_dir, "posts"), "body")


WORD_COUNT_DUCKDB = r"""
SELECT w AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(body, '[ \n]')) AS w FROM posts WHERE body IS NOT NULL)
WHERE w <> '' GROUP BY w
"""


def stream_word_count_into(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Run the streaming word count over ``source`` until it is drained; return the current counts.

    State and offsets live in ``root/checkpoint``: calling this again with the
    same ``root`` after more input arrived resumes without losing or
    double-counting anything.
    """
    counts = count_words(source, "body")
    run_update_query(counts, f"{root}/counts", f"{root}/checkpoint")
    return latest_per_key(spark, f"{root}/counts", ["word"], ["cnt"], counts)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count as a checkpointed streaming job over the posts table."""
    root = work_dir(spark, "stream_word_count")
    return stream_word_count_into(spark, stream_table(spark, data_dir, "posts"), root)
