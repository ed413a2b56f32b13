import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import logs

LOG = [("t", 0, 0, dt.datetime(2026, 3, 1, 0, 0)), ("t", 0, 1, dt.datetime(2026, 3, 1, 1, 0)),
       ("t", 0, 2, dt.datetime(2026, 3, 1, 2, 0)), ("t", 1, 5, dt.datetime(2026, 3, 1, 0, 30)),
       ("t", 1, 6, dt.datetime(2026, 3, 1, 2, 30))]
SCHEMA = "topic string, queue_id int, queue_offset long, store_ts timestamp"


def _offsets(df):
    return sorted((r.queue_id, r.queue_offset) for r in df.collect())


def test_replay_strategies(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    assert _offsets(logs.replay_from(log, "earliest")) == [(0, 0), (0, 1), (0, 2), (1, 5), (1, 6)]
    assert _offsets(logs.replay_from(log, "latest")) == []
    assert _offsets(logs.replay_from(log, "offset", 2)) == [(0, 2), (1, 5), (1, 6)]
    assert _offsets(logs.replay_from(log, "time", "2026-03-01 01:00:00")) == [(0, 1), (0, 2), (1, 6)]
    assert _offsets(logs.replay_from(log, "duration", "1 hour")) == [(0, 2), (1, 6)]
    committed = spark.createDataFrame([("t", 0, 2), ("t", 1, 6)],
                                      "topic string, queue_id int, committed_offset long")
    assert _offsets(logs.replay_from(log, "shift", -1, committed=committed)) == [
        (0, 1), (0, 2), (1, 5), (1, 6)]


def test_snowflake_ids_unique_and_increasing(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    ids = logs.snowflake_ids(log, "store_ts", F.col("queue_id"), ["queue_offset"]).collect()
    assert len({r.id for r in ids}) == len(LOG)
    by_time = sorted(ids, key=lambda r: (r.store_ts, r.queue_id))
    assert [r.id for r in by_time] == sorted(r.id for r in ids)


def test_snapshot_updates_and_changelog(spark):
    hist = spark.createDataFrame(
        [(1, 1, "a", False), (1, 2, "b", False), (1, 3, "c", False), (2, 1, "x", False),
         (2, 2, None, True)], "id int, version int, v string, gone boolean")
    snap = logs.snapshot_as_of(hist, ["id"], "version", 3, in_flight=[3], deleted="gone")
    assert sorted((r.id, r.v) for r in snap.collect()) == [(1, "b")]
    df = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id int, x int")
    upd = logs.update_where(df, F.col("x") > 15, {"x": F.lit(0)})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, 10), (2, None), (3, 0)]
    assert sorted(r.id for r in logs.delete_where(df, F.col("x") > 15).collect()) == [1, 2]
    log = spark.createDataFrame([(1, True, "a", 1), (2, False, "a", 1), (2, True, "a", 2)],
                                "seq long, is_add boolean, name string, cnt long")
    assert [tuple(r) for r in logs.upsert_changelog(log, ["name"], "seq").collect()] == [
        ("a", 2, 2)]
