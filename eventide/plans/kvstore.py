"""Key/value store jobs over the command log ``kv_ops``, including geo sets.

The store's single-key commands are re-aimed as bulk jobs over all keys at
once: the log is replayed per key by the operators in
:mod:`eventide.operators.keyed`, and geo queries run over the replayed
positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.geo import KM_PER_MILE, geohash, haversine_km
from eventide.functions.strings import glob_to_regex
from eventide.operators import keyed
from eventide.operators.ordering import block_by, number_rows, with_balanced_blocks
from eventide.session import work_dir
from eventide.sources.tables import read_table


def _ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_ops")


def kv_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every string key after replaying the command log."""
    return keyed.string_values(_ops(spark, data_dir))


def kv_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net counter totals per key from increment and decrement commands."""
    return keyed.counters(_ops(spark, data_dir))


KV_COUNTERS_DUCKDB = r"""
WITH o AS (SELECT key, upper(cmd) AS c, len(args) AS n, args[1] AS a FROM kv_ops),
d AS (SELECT key, c, CASE
        WHEN c = 'INCR' AND n = 0 THEN 1.0 WHEN c = 'DECR' AND n = 0 THEN -1.0
        WHEN c = 'INCRBY' AND n = 1 AND regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT)::DOUBLE
        WHEN c = 'DECRBY' AND n = 1 AND regexp_full_match(a, '[+-]?[0-9]+') THEN -TRY_CAST(a AS BIGINT)::DOUBLE
        WHEN c = 'INCRBYFLOAT' AND n = 1
             AND regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(a AS DOUBLE) END AS delta FROM o)
SELECT key, sum(delta) AS total, count(*) AS ops, bool_or(c = 'INCRBYFLOAT') AS has_float
FROM d WHERE delta IS NOT NULL GROUP BY key
"""


def kv_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field maps per key (such as shopping carts) after replaying hash commands."""
    return keyed.hash_fields(_ops(spark, data_dir))


def kv_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lists per key after pushes and pops at both ends."""
    return keyed.list_elements(_ops(spark, data_dir))


def kv_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per set key with the set's size."""
    return keyed.set_members(_ops(spark, data_dir))


def set_algebra(members: DataFrame, prefix: str = "tags:") -> DataFrame:
    """Union, intersection and difference of the two largest sets whose key has ``prefix``."""
    cards = members.where(F.col("key").startswith(prefix)).select("key", "card").distinct()
    top = cards.orderBy(F.col("card").desc(), F.col("key").asc()).limit(2)
    named = top.withColumn("_i", F.row_number().over(
        Window.orderBy(F.col("card").desc(), F.col("key").asc())))
    pair = named.groupBy().agg(F.max(F.when(F.col("_i") == 1, F.col("key"))).alias("key_a"),
                               F.max(F.when(F.col("_i") == 2, F.col("key"))).alias("key_b"))
    pair = pair.where(F.col("key_b").isNotNull())
    a = members.join(pair, members["key"] == pair["key_a"]).select("member", "key_a", "key_b",
                                                                    F.lit(1).alias("_a"))
    b = members.join(pair, members["key"] == pair["key_b"]).select("member", "key_a", "key_b",
                                                                    F.lit(1).alias("_b"))
    both = a.join(b, ["member", "key_a", "key_b"], "full")
    ops = F.filter(F.array(
        F.lit("union"), F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.lit("inter")),
        F.when(F.col("_a").isNotNull() & F.col("_b").isNull(), F.lit("diff"))),
        lambda x: x.isNotNull())
    return both.select(F.explode(ops).alias("op"), "member", "key_a", "key_b")


def kv_set_algebra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and difference of the two largest tag sets."""
    return set_algebra(keyed.set_members(_ops(spark, data_dir)))


def kv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and 0-based ascending ranks per sorted-set key (ties by member)."""
    scores = keyed.sorted_set_scores(_ops(spark, data_dir))
    return rank_within_keys(scores, "key", ["score", "member"], "rank")


def rank_within_keys(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """0-based position within each key by ``order``, without sorting a key in one task.

    Rows are range-partitioned by (key, order) and materialised once, so
    within a key the partition number grows with the order and serves as the
    block of a blocked row numbering; a very large key is spread over several
    partitions.
    """
    blocked = with_balanced_blocks(df, [key], order)
    numbered = number_rows(blocked, [key], order, F.col("_rblk"), "_n")
    return numbered.withColumn(name, (F.col("_n") - 1).cast("long")).drop("_rblk", "_n")


def pf_sketches(ops: DataFrame, lg_k: int = 14) -> DataFrame:
    """One distinct-count sketch per key from PFADD elements."""
    ops = keyed.normalise(ops)
    elems = ops.where(F.col("cmd") == "PFADD").select("key", F.explode_outer("args").alias("e"))
    return elems.groupBy("key").agg(F.hll_sketch_agg("e", lg_k).alias("sketch"))


def pf_counts(sketches: DataFrame) -> DataFrame:
    """Estimates per key, plus ``uv:<page>:all`` merged from the day keys ``uv:<page>:<day>``."""
    per_key = sketches.select("key", F.hll_sketch_estimate("sketch").alias("estimate"))
    page = F.regexp_extract("key", r"^uv:([^:]+):([^:]+)$", 1)
    pages = (sketches.where(F.col("key").rlike(r"^uv:[^:]+:[^:]+$"))
             .groupBy(page.alias("page")).agg(F.hll_union_agg("sketch", True).alias("s"))
             .select(F.concat(F.lit("uv:"), "page", F.lit(":all")).alias("key"),
                     F.hll_sketch_estimate("s").alias("estimate")))
    return per_key.unionByName(pages)


def kv_pf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct elements per counter key and per page across days."""
    path = f"{work_dir(spark, 'pf_sketches')}/sketches"
    pf_sketches(_ops(spark, data_dir)).write.parquet(path)
    return pf_counts(spark.read.parquet(path))


def kv_sign_in_bitmaps(spark: SparkSession, data_dir: str, days: int = 31) -> DataFrame:
    """Monthly sign-in calendars: days signed, first-week count, first day and the day bits."""
    bits = keyed.bit_values(_ops(spark, data_dir))
    ones = F.col("bit") == 1
    per_key = bits.groupBy("key").agg(
        F.count_if(ones).alias("signed_days"),
        F.count_if(ones & (F.col("offset") < 7)).alias("first_week"),
        F.min(F.when(ones, F.col("offset"))).alias("first_day"),
        F.collect_set(F.when(ones & (F.col("offset") < days), F.col("offset"))).alias("_days"))
    calendar = F.array_join(F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(days - 1).cast("long")),
        lambda i: F.when(F.array_contains("_days", i), F.lit("1")).otherwise(F.lit("0"))), "")
    return per_key.select("key", "signed_days", "first_week", "first_day",
                          calendar.alias("bits"))


def kv_hot_keys(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most requested keys of the last day with their current string values."""
    ops = _ops(spark, data_dir)
    as_of = ops.agg(F.max("ts").alias("as_of"))
    recent = (ops.join(as_of.hint("broadcast"), how="inner")
              .where((F.col("ts") > F.col("as_of") - F.expr("INTERVAL 24 HOURS"))
                     & (F.col("ts") <= F.col("as_of"))))
    counts = recent.groupBy("key").agg(F.count(F.lit(1)).alias("requests"))
    order = [F.col("requests").desc(), F.col("key").asc()]
    top = counts.orderBy(*order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # Only the kept keys' histories are replayed (the top-n table is n rows).
    wanted = ops.join(F.broadcast(top.select("key")), "key", "left_semi")
    values = keyed.string_values(wanted).select("key", "value")
    return top.join(values, "key", "left").select("rank", "key", "requests", "value")


KV_PATTERNS = ["pv:page:00*", "sign:*:202603", "cart:??000001?"]


def kv_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct key of the log matching each glob pattern."""
    keys = _ops(spark, data_dir).select("key").distinct()
    matches = F.filter(F.array(*[
        F.when(F.col("key").rlike(glob_to_regex(p)), F.lit(p)) for p in KV_PATTERNS]),
        lambda x: x.isNotNull())
    return keys.select(F.explode(matches).alias("pattern"), "key")


def kv_geo_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid position of every member of each geo key."""
    return keyed.geo_positions(_ops(spark, data_dir))


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every member of a geo key to the key's reference (smallest) member."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    ref = pos.groupBy("key").agg(F.min(F.struct("member", "lat", "lon")).alias("_r"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("_r.lat"), F.col("_r.lon"))
    return pos.join(ref, "key").select(
        "key", "member", F.col("_r.member").alias("ref_member"), km.alias("distance_km"),
        (km / KM_PER_MILE).alias("distance_mi"))


# The six named centres (latitude, longitude) the radius report is run for.
CENTRES = [("norvale", 46.2, 7.4), ("eastmere", 44.1, -1.3), ("kestrel", 39.7, 21.2),
           ("dunmore", 35.0, 136.9), ("fairhaven", -33.4, 150.8), ("tavu", -17.0, 179.95)]


def geo_radius(spark: SparkSession, data_dir: str, radius_km: float = 10.0,
               n: int = 10) -> DataFrame:
    """The nearest stored places within ten kilometres of each centre, sorted and limited."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    centres = F.array(*[F.struct(F.lit(c).alias("centre"), F.lit(la).alias("clat"),
                                 F.lit(lo).alias("clon")) for c, la, lo in CENTRES])
    near = pos.select("key", "member", "lat", "lon", F.inline(centres)).withColumn(
        "distance_km", haversine_km(F.col("clat"), F.col("clon"), F.col("lat"), F.col("lon")))
    kept = near.where(F.col("distance_km") <= radius_km)
    w = Window.partitionBy("centre").orderBy("distance_km", "key", "member")
    return (kept.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("centre", "rank", "key", "member", "distance_km"))


def geo_cells(spark: SparkSession, data_dir: str, chars: int = 5) -> DataFrame:
    """Places per geohash cell of five characters."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    return (pos.select(geohash(F.col("lat"), F.col("lon"), chars).alias("cell"))
            .groupBy("cell").agg(F.count(F.lit(1)).alias("points")))


def geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box per geo key, wrapping across the date line when that is narrower."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    b = pos.groupBy("key").agg(
        F.max("lat").alias("top"), F.min("lat").alias("bottom"),
        F.min("lon").alias("_min"), F.max("lon").alias("_max"),
        F.min(F.when(F.col("lon") >= 0, F.col("lon"))).alias("_pos_min"),
        F.max(F.when(F.col("lon") < 0, F.col("lon"))).alias("_neg_max"))
    plain = F.col("_max") - F.col("_min")
    wrapped = 360 - (F.col("_pos_min") - F.col("_neg_max"))
    wrap = F.col("_pos_min").isNotNull() & F.col("_neg_max").isNotNull() & (wrapped < plain)
    return b.select("key", "top", F.when(wrap, F.col("_pos_min")).otherwise(F.col("_min")).alias(
        "left"), "bottom", F.when(wrap, F.col("_neg_max")).otherwise(F.col("_max")).alias("right"))


def geo_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude and longitude of each geo key's places, with the count."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    return pos.groupBy("key").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                  F.count(F.lit(1)).alias("count"))


def geo_line(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    """An ordered GeoJSON line per geo key (by op_id), at most ``limit`` points."""
    pos = keyed.geo_positions(_ops(spark, data_dir))
    first = number_rows(pos, ["key"], ["op_id", "member"], block_by("op_id", 1 << 20), "_n").where(
        F.col("_n") <= limit)
    totals = pos.groupBy("key").agg(F.count(F.lit(1)).alias("_total"))
    lines = first.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("op_id", "lon", "lat"))).alias("_pts"))
    coords = F.transform("_pts", lambda p: F.array(p["lon"], p["lat"]))
    geo = F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))
    return lines.join(totals, "key").select(
        "key", geo.alias("line"), F.size("_pts").cast("long").alias("points"),
        (F.col("_total") <= limit).alias("complete"))
