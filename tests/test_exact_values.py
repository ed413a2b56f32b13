"""Hand-written expectations for values that are easy to get subtly wrong."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.strings import decimal_long, glob_to_regex
from eventide.operators import keyed, logs
from eventide.operators.search import analyze
from eventide.plans import clickstream
from eventide.sources.tables import read_table


def test_tokens_are_lower_cased_character_by_character(spark):
    row = spark.createDataFrame([("İstanbul ΟΔΟΣ Straße",)], "t string").select(analyze(F.col("t")).alias("t"))
    assert row.first().t == ["istanbul", "οδοσ", "straße"]


def test_patterns_do_not_end_before_a_final_newline(spark):
    row = spark.createDataFrame([("12\n", "cart:1\n", "cart:1")], "n string, a string, b string").select(
        decimal_long("n").alias("n"), F.col("a").rlike(glob_to_regex("cart:?")).alias("a"),
        F.col("b").rlike(glob_to_regex("cart:?")).alias("b")).first()
    assert tuple(row) == (None, False, True)


def test_far_expiry_does_not_end_the_replay(spark):
    at = dt.datetime(2026, 3, 2)
    ops = [(1, at, "c", "SET", "k", ["v"]), (2, at, "c", "EXPIRE", "k", ["99999999999999"]),
           (3, at, "c", "SET", "m", ["w"]), (4, at, "c", "EXPIRE", "m", ["60"])]
    got = keyed.string_values(spark.createDataFrame(
        ops, "op_id long, ts timestamp, client string, cmd string, key string, args array<string>"))
    assert {r.key: (r.value, r.expire_at) for r in got.collect()} == {
        "k": ("v", None), "m": ("w", at + dt.timedelta(minutes=1))}


def test_ids_of_a_crowded_millisecond_stay_unique(spark):
    rows = spark.range(9000).select("id", F.timestamp_millis(F.lit(1_000_000) + (F.col("id") > 8990).cast("long")).alias("ts"))
    got = logs.snowflake_ids(rows.withColumnRenamed("id", "n"), "ts", F.lit(3), ["n"]).orderBy("n").collect()
    ids = [r.id for r in got]
    assert None not in ids and ids == sorted(set(ids))
    assert {i >> 22 for i in ids} == {1_000_000, 1_000_001, 1_000_002}


def test_merged_views_without_late_rows(spark, small_dir):
    merged = clickstream.item_views_merged(spark, small_dir, cutoff="2030-01-01 00:00:00")
    whole = clickstream.hourly_item_views(read_table(spark, small_dir, "user_behavior"))
    assert merged.count() == whole.count() > 0
