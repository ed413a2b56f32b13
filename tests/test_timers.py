"""Timers against a replay row by row, under a rule chosen at random."""

import random

from pyspark.sql import functions as F

from eventide.operators.timers import fire_timers


def replay(rows, end):
    fired = []
    for key in {r[0] for r in rows} - {None}:
        due = set_ts = None
        for _, ts, _, new_due, cancels in sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3]):
            if due is not None and due <= ts:
                fired.append((key, set_ts, due))
                due = None
            if cancels:
                due = None
            if new_due is not None and due is None:
                set_ts, due = ts, new_due
        if due is not None and due <= end:
            fired.append((key, set_ts, due))
    return sorted(fired)


def test_any_rule(spark):
    rng = random.Random(5)
    rows = []
    for seq in range(1500):
        key, ts = rng.choice([None, "a", "a", "a", "b", "c"]), rng.randrange(700)
        rows.append((key, ts, seq, rng.choice([None, ts, ts + rng.randrange(1, 60)]), rng.choice([None, False, False, True])))
    df = spark.createDataFrame(rows, "name string, ts long, seq long, due long, cancels boolean").repartition(5)
    for end in (700, 730):
        got = fire_timers(df, "name", "ts", "seq", F.col("due"), F.col("cancels"), end, F.floor(F.col("ts") / 50))
        assert sorted(map(tuple, got.collect())) == replay(rows, end)


def test_no_rows(spark):
    df = spark.createDataFrame([], "name string, ts long, seq long")
    assert fire_timers(df, "name", "ts", "seq", F.col("ts"), F.lit(True), 9, F.col("ts")).count() == 0
