"""Clickstream jobs over ``user_behavior``: hot items, sessions, unique visitors.

The input is a table of user actions (``pv``, ``cart``, ``fav``, ``buy``) with
event time ``ts`` in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_instant
from eventide.operators.logs import delete_where, update_where
from eventide.operators.ordering import running, with_balanced_blocks
from eventide.operators.windows import sliding_pane_counts, top_n_per_group
from eventide.session import work_dir
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.ranking import rank_to_the_end
from eventide.streaming.views import latest_per_key, run_update_query


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly ``pv`` (case and spaces matter)."""
    return behavior.where(F.col("behavior") == F.lit("pv"))


def rank_hot_items(behavior: DataFrame, size_s: int = 3600, slide_s: int = 300,
                   n: int = 5) -> DataFrame:
    """Top ``n`` items by page views per sliding window end.

    Returns ``(window_end ms, item_id, cnt, rank)``; ties rank by item id.
    """
    counts = sliding_pane_counts(page_views(behavior), ["item_id"], F.col("ts"), size_s, slide_s, best=n)
    ranked = top_n_per_group(counts, ["window_end"],
                             [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select((F.col("window_end") * 1000).alias("window_end"), "item_id", "cnt",
                         F.col("rank").cast("int").alias("rank"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items in every 1 h window sliding by 5 min."""
    return rank_hot_items(read_table(spark, data_dir, "user_behavior"))


def hot_items_stream(spark: SparkSession, data_dir: str, files_per_trigger: int = 1000) -> DataFrame:
    """The hot-items ranking as a stream: one final ranking per window, emitted when it closes.

    Files may hold the rows in any order, so the disorder allowed is the time that the table spans.
    """
    first, last = read_table(spark, data_dir, "user_behavior").agg(F.min("ts"), F.max("ts")).first()
    events = stream_table(spark, data_dir, "user_behavior", files_per_trigger).select(
        F.col("item_id").alias("key"), (F.col("behavior") == "pv").alias("counts"), "ts")
    ranked = rank_to_the_end(events, work_dir(spark, "hot_items"), last or 0, (last or 0) - (first or 0))
    return ranked.select("window_end", F.col("key").alias("item_id"), "cnt", "rank")


BEHAVIORS = ["pv", "cart", "fav", "buy"]


def repair(behavior: DataFrame) -> DataFrame:
    """Misspelt behaviors corrected in place, then rows deleted whose behavior stays unknown."""
    meant = F.lower(F.trim("behavior"))
    corrected = update_where(behavior, meant.isin(BEHAVIORS), {"behavior": meant})
    return delete_where(corrected, ~F.coalesce(F.col("behavior"), F.lit("")).isin(BEHAVIORS))


def repair_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream repaired by condition and written as a new version of the table."""
    path = f"{work_dir(spark, 'user_behavior')}/version"
    behavior = read_table(spark, data_dir, "user_behavior")
    repair(behavior).write.parquet(path)
    return spark.read.schema(behavior.schema).parquet(path)


REPAIR_BEHAVIOR_DUCKDB = """
SELECT user_id, item_id, category_id, lower(trim(behavior, ' ')) AS behavior, ts
FROM user_behavior WHERE lower(trim(behavior, ' ')) IN ('pv', 'cart', 'fav', 'buy')
"""

# Views are counted per slide, and the counts dealt out by item before each is copied into its twelve windows.
HOT_ITEMS_SPARK_SQL = """
WITH slides AS (
  SELECT window(event_time, '5 minutes').end AS slide_end, item_id, count(*) AS cnt
  FROM clickstream WHERE behavior = 'pv' GROUP BY 1, 2
), dealt AS (
  SELECT /*+ REPARTITION({parts}, item_id) */ unix_millis(slide_end) AS slide_end, item_id, cnt FROM slides
), counted AS (
  SELECT slide_end + nth * 300000 AS window_end, item_id, sum(cnt) AS cnt
  FROM dealt LATERAL VIEW explode(sequence(0, 11)) AS nth GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank FROM counted
)
SELECT window_end, item_id, cnt, rank FROM ranked WHERE rank <= 5
"""


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking as a SQL query over a registered view of the clickstream."""
    behavior = read_table(spark, data_dir, "user_behavior")
    behavior.withColumn("event_time", F.timestamp_seconds("ts")).createOrReplaceTempView(
        "clickstream")
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(parts=int(spark.conf.get("spark.sql.shuffle.partitions"))))


# Reference query for the hot-items ranking in DuckDB over the raw table.
HOT_ITEMS_DUCKDB = """
WITH pv AS (SELECT item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (ts // 300 + i) * 300 AS wend FROM pv, range(1, 13) t(i)),
c AS (SELECT wend * 1000 AS window_end, item_id, count(*) AS cnt FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
      FROM c)
SELECT window_end, item_id, cnt, rank FROM r WHERE rank <= 5
"""


def busy_users(behavior: DataFrame) -> DataFrame:
    """Users with more than a tenth of the events that a task gets on average, as ``busy``.

    So there are at most ten for each task, however large the table is.
    """
    share = behavior.count() / int(behavior.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return behavior.groupBy(F.col("user_id").alias("busy")).count().where(F.col("count") > share / 10).select("busy")


def sessionize(behavior: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions per user: consecutive events at most ``gap_s`` apart share a session.

    A session starts at an event whose previous event of the same user is
    more than ``gap_s`` earlier (or absent). The events of most users are
    shuffled once, by user, then ordered and counted where they are. Those of
    very active users are spread over many tasks: there the previous event time
    and the session come from running maxima over blocks of similar numbers of
    events.
    """
    events = behavior.select("user_id", "item_id", "behavior", "ts")
    busy, is_busy = F.broadcast(busy_users(behavior)), F.col("user_id").eqNullSafe(F.col("busy"))
    start = F.when(F.col("_prev_ts").isNull() | (F.col("ts") - F.col("_prev_ts") > gap_s), F.col("ts"))

    in_time = Window.partitionBy("user_id").orderBy("ts")
    together = (events.join(busy, is_busy, "left_anti").withColumn("_prev_ts", F.lag("ts").over(in_time))
                .withColumn("_session", F.max(start).over(in_time)))

    blocks = with_balanced_blocks(events.join(busy, is_busy, "left_semi"), ["user_id"], ["ts"])
    ordered = running(blocks, ["user_id"], ["ts"], F.col("_rblk"),
                      [("_prev_ts", "max", F.col("ts"))], inclusive=False)
    # Rows with equal ts are interchangeable here: the frame excludes the row
    # itself but may include its twins, whose gap is 0 either way.
    spread = running(ordered.withColumn("_start", start), ["user_id"],
                     [F.col("ts"), F.col("_start").desc_nulls_last()],
                     F.col("_rblk"), [("_session", "max", F.col("_start"))])

    def sessions(tagged: DataFrame, items: Column) -> DataFrame:
        return (tagged.groupBy("user_id", "_session").agg(
            F.max("ts").alias("_last"), F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("behavior") == "pv", 1)).alias("pv"), items.alias("items"))
            .select("user_id", F.timestamp_seconds("_session").alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"),
                    "events", "pv", "items"))
    # A set takes less memory than a distinct count, but only while a session is small.
    return (sessions(together, F.size(F.collect_set("item_id")).cast("long"))
            .unionByName(sessions(spread, F.count_distinct("item_id"))))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsing sessions per user, split by more than 30 minutes without events."""
    return sessionize(read_table(spark, data_dir, "user_behavior"))


USER_SESSIONS_DUCKDB = """
WITH e AS (SELECT user_id, item_id, behavior, ts,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM user_behavior),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 1800) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""


def hourly_visitor_sketches(behavior: DataFrame, lg_k: int = 14) -> DataFrame:
    """One mergeable distinct-count sketch of viewing users per UTC hour."""
    hour = (F.floor(F.col("ts") / 3600) * 3600).cast("long")
    return (page_views(behavior).groupBy(hour.alias("hour"))
            .agg(F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sketch")))


def visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Hourly estimates and daily estimates by merging the stored hourly sketches."""
    hourly = sketches.select(F.lit("hour").alias("grain"),
                             F.timestamp_seconds("hour").alias("window_start"),
                             F.hll_sketch_estimate("sketch").alias("uv"))
    daily = (sketches.groupBy((F.floor(F.col("hour") / 86400) * 86400).alias("day"))
             .agg(F.hll_union_agg("sketch").alias("sketch"))
             .select(F.lit("day").alias("grain"), F.timestamp_seconds("day").alias("window_start"),
                     F.hll_sketch_estimate("sketch").alias("uv")))
    return hourly.unionByName(daily)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct viewing users per hour and per day (from merged hourly sketches)."""
    path = f"{work_dir(spark, 'visitor_sketches')}/hourly"
    hourly_visitor_sketches(read_table(spark, data_dir, "user_behavior")).write.parquet(path)
    return visitors_from_sketches(spark.read.parquet(path))


def hourly_item_views(behavior: DataFrame) -> DataFrame:
    """Page views per (UTC hour, item)."""
    hour = (F.floor(F.col("ts") / 3600) * 3600).cast("long")
    return (page_views(behavior).groupBy(hour.alias("hour"), "item_id")
            .agg(F.count(F.lit(1)).alias("cnt")))


def merge_item_views(batch_view: DataFrame, realtime_view: DataFrame) -> DataFrame:
    """Serve the union of a batch view and a real-time view, re-aggregated by key.

    Re-aggregating (instead of a plain union) keeps the result right even
    when an hour straddles the cutoff and appears in both views.
    """
    return (batch_view.unionByName(realtime_view).groupBy("hour", "item_id")
            .agg(F.sum("cnt").alias("cnt"))
            .select(F.timestamp_seconds("hour").alias("hour_start"), "item_id",
                    F.col("cnt").cast("long").alias("cnt")))


ITEM_VIEWS_DUCKDB = """
SELECT to_timestamp((ts // 3600) * 3600) AS hour_start, item_id, count(*) AS cnt
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


ITEM_VIEWS_CUTOFF = "2026-03-06 00:00:00"


def item_views_merged(spark: SparkSession, data_dir: str,
                      cutoff: str = ITEM_VIEWS_CUTOFF) -> DataFrame:
    """Hourly item views served from a stored batch view plus a streaming real-time view.

    Rows before ``cutoff`` are counted by a batch job and stored as a table;
    rows at or after it are counted by a streaming job that keeps its state in
    a checkpoint. Serving re-aggregates both, which equals a full recount.
    """
    root = work_dir(spark, "item_views")
    cutoff_s = F.unix_seconds(utc_instant(cutoff))
    behavior = read_table(spark, data_dir, "user_behavior")
    hourly_item_views(behavior.where(F.col("ts") < cutoff_s)).write.parquet(f"{root}/batch")

    live = stream_table(spark, data_dir, "user_behavior").where(F.col("ts") >= cutoff_s)
    counted = hourly_item_views(live)
    run_update_query(counted, f"{root}/realtime", f"{root}/checkpoint")
    realtime = latest_per_key(spark, f"{root}/realtime", ["hour", "item_id"], ["cnt"], counted)
    return merge_item_views(spark.read.parquet(f"{root}/batch"), realtime)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item the users who viewed it, those who then carted it, and those who then bought it.

    Each step counts from the user's first time in the step before, so repeated
    rows and the order of arrival change nothing.
    """
    behavior = read_table(spark, data_dir, "user_behavior")
    pair = ["user_id", "item_id"]

    def first_after(kind: str, earlier: DataFrame) -> DataFrame:
        rows = behavior.where(F.col("behavior") == kind).groupBy(*pair, "ts").agg(F.count("*"))
        return (rows.join(earlier.withColumnRenamed("at", "_since"), pair).where("ts >= _since")
                .groupBy(*pair).agg(F.min("ts").alias("at")))

    viewed = behavior.where(F.col("behavior") == "pv").groupBy(*pair).agg(F.min("ts").alias("at"))
    carted = first_after("cart", viewed)
    bought = first_after("buy", carted)
    counts = None
    for name, step in (("viewers", viewed), ("carted", carted), ("bought", bought)):
        users = step.groupBy("item_id").agg(F.count("*").alias(name))
        counts = users if counts is None else counts.join(users, "item_id", "left")
    return counts.fillna(0)


PURCHASE_FUNNEL_DUCKDB = """
WITH v AS (SELECT user_id, item_id, min(ts) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.item_id, min(b.ts) AS t FROM v JOIN user_behavior b
      ON b.user_id = v.user_id AND b.item_id = v.item_id AND b.behavior = 'cart' AND b.ts >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT c.user_id, c.item_id FROM c JOIN user_behavior b
      ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy' AND b.ts >= c.t)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carted, count(p.user_id) AS bought
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id) GROUP BY v.item_id
"""


def recent_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's ``n`` latest viewed distinct items, newest first, as (user_id, pos, item_id, viewed_ts)."""
    views = (read_table(spark, data_dir, "user_behavior").where(F.col("behavior") == "pv")
             .groupBy("user_id", "item_id").agg(F.max("ts").alias("viewed_ts")))
    newest = Window.partitionBy("user_id").orderBy(F.desc("viewed_ts"), "item_id")
    return (views.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= n)
            .select("user_id", (F.col("_n") - 1).alias("pos"), "item_id", "viewed_ts"))


RECENT_ITEMS_DUCKDB = """
WITH v AS (SELECT user_id, item_id, max(ts) AS viewed_ts FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT user_id, (row_number() OVER w - 1)::INT AS pos, item_id, viewed_ts FROM v
WINDOW w AS (PARTITION BY user_id ORDER BY viewed_ts DESC, item_id) QUALIFY row_number() OVER w <= 10
"""
