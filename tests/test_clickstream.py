from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from eventide.plans import clickstream as cs
from eventide.sources.tables import SCHEMAS


def test_hot_items_matches_reference_sql(spark, sf_dir):
    got = rows_of_spark(cs.hot_items(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), cs.HOT_ITEMS_DUCKDB)
    assert_same_rows(got, want, key_len=2)


def test_hot_items_sql_equals_dataframe_form(spark, sf_dir):
    a = rows_of_spark(cs.hot_items_sql(spark, sf_dir))
    b = rows_of_spark(cs.hot_items(spark, sf_dir))
    assert_same_rows(a, b, key_len=2)


def test_hot_items_sql_shuffles_no_copies(spark, sf_dir):
    """Counts are copied into their windows after they were dealt out, and only ranked items move again."""
    plan = cs.hot_items_sql(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Generate")[0].count("Exchange") == 1


def test_hot_items_shuffles_no_copies(spark, sf_dir):
    """A view's count is copied into its windows after the items were dealt out, and only ranked items move again."""
    plan = cs.hot_items(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Generate")[0].count("Exchange") == 1


def test_ranks_are_dense_from_one(spark, sf_dir):
    rows = cs.hot_items(spark, sf_dir).groupBy("window_end").agg(
        {"rank": "max", "*": "count"}).collect()
    assert all(r["max(rank)"] == r["count(1)"] for r in rows)


def test_user_sessions_match_reference_sql(spark, sf_dir):
    got = rows_of_spark(cs.user_sessions(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), cs.USER_SESSIONS_DUCKDB)
    assert_same_rows(got, want, key_len=2)


def test_user_sessions_shuffle_events_once(spark, sf_dir):
    """The events of users who are not very active move once, by user, and are counted where they are."""
    plan = cs.user_sessions(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("LeftAnti")[0].count("Exchange hashpartitioning") == 1


def test_busy_users_have_the_same_sessions(spark, monkeypatch):
    """Whether a user's events are spread or not; also for repeated rows and missing values."""
    rows = [(user, (7 * k) % 5, 0, ("pv", "buy", None)[k % 3], 1000 * user + 600 * k * (k % 7))
            for user in range(4) for k in range(40)]
    odd = [(1, None, 0, "pv", 50), (1, 3, 0, "pv", None), (1, 4, 0, "pv", None), (None, 1, 0, "pv", 9), (5, None, 0, None, None)]
    behavior = spark.createDataFrame(rows + rows[::3] + odd * 2, SCHEMAS["user_behavior"])
    found = []
    for busy in ("true", "false", "user_id = 2"):
        monkeypatch.setattr(cs, "busy_users", lambda b, busy=busy: b.where(busy).select(F.col("user_id").alias("busy")).distinct())
        found.append(sorted(map(str, cs.sessionize(behavior).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) > 8


def test_unique_visitors_within_error_bound(spark, sf_dir):
    est = {(r.grain, r.window_start.replace(tzinfo=None)): r.uv
           for r in cs.unique_visitors(spark, sf_dir).collect()}
    exact = rows_of_duck(duck(sf_dir), """
        SELECT 'hour', to_timestamp((ts // 3600) * 3600), count(DISTINCT user_id)
        FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
        UNION ALL
        SELECT 'day', to_timestamp((ts // 86400) * 86400), count(DISTINCT user_id)
        FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL""")
    assert len(est) == len(exact)
    for grain, start, n in exact:
        uv = est[(grain, start)]
        assert abs(uv - n) <= (2 if n < 100 else 0.025 * n)


def test_item_views_merged_equals_recount(spark, sf_dir):
    got = rows_of_spark(cs.item_views_merged(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), cs.ITEM_VIEWS_DUCKDB)
    assert_same_rows(got, want, key_len=2)


def test_repair_behavior(spark, sf_dir):
    repaired = cs.repair_behavior(spark, sf_dir)
    assert_same_rows(rows_of_spark(repaired), rows_of_duck(duck(sf_dir), cs.REPAIR_BEHAVIOR_DUCKDB))
    assert cs.repair(repaired).exceptAll(repaired).isEmpty() and cs.repair(repaired).count() == repaired.count()
