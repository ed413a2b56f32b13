"""One busy key holds most rows and spans several blocks; results must equal a plain replay."""

import random

import numpy as np
from pyspark.sql import functions as F
from eventide.operators.alerts import rising_alerts
from eventide.operators.quantiles import exact_percentiles
from eventide.plans.clickstream import sessionize

FEED = "lsn long, op string, id long, base_version long, present array<string>, a string, b long"


def _feed(rng, n=600):
    """Changes of which most concern id 1."""
    rows = []
    for lsn in range(n):
        op = rng.choices(["UPDATE", "INSERT", "DELETE"], [30, 1, 1])[0]
        present = [] if op == "DELETE" else [c for c in "ab" if rng.random() < 0.5]
        rows.append((lsn, op, 1 if rng.random() < 0.8 else rng.randint(2, 5), rng.randint(1, 6), present,
                     rng.choice(["x", "y", None]) if "a" in present else None,
                     rng.randint(0, 9) if "b" in present else None))
    return rows


def test_sessions_of_a_busy_user(spark):
    rng = random.Random(1)
    times = sorted(rng.randint(0, 200_000) for _ in range(900))
    events = [(1, rng.randint(1, 50), "pv", t) for t in times] + [(2, 1, "buy", 5), (2, 1, "pv", 5)]
    want, last = [], None
    for _, _, _, t in events[:900]:
        if last is None or t - last > 300:
            want.append([t, 0])
        want[-1][1] += 1
        last = t
    got = sessionize(spark.createDataFrame(events, "user_id long, item_id long, behavior string, ts long"), 300)
    found = got.select("user_id", F.unix_seconds("session_start"), "events", "pv").collect()
    assert sorted(tuple(r) for r in found) == [*((1, t, n, n) for t, n in want), (2, 5, 2, 1)]


def test_percentiles_of_a_busy_group(spark):
    rng = random.Random(2)
    values = {"busy": [rng.choice([5, rng.randint(0, 10_000)]) for _ in range(3000)], "one": [4], "two": [1, 2]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    ps = [0.0, 0.25, 0.5, 0.99, 1.0]
    for row in exact_percentiles(df, ["k"], F.col("v"), ps).collect():
        assert np.allclose(row[1:], np.quantile(values.pop(row.k), ps))
    assert not values


def test_alerts_of_a_stuck_sensor(spark):
    stuck = [(i, "s", 10 + i, 20.0) for i in range(500)]
    rows = [(-1, "s", 0, 10.0), *stuck, (600, "s", 600, 21.0), (601, "s", 605, 3.0)]
    df = spark.createDataFrame(rows, "seq long, name string, ts long, temperature double")
    got = rising_alerts(df, "name", "ts", "seq", "temperature", 10, 700, F.floor(F.col("ts") / 60))
    assert sorted(tuple(r) for r in got.collect()) == [("s", 10, 0), ("s", 20, 10)]
