import glob
import json
import os
import re

import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from eventide.operators.alerts import rising_alerts
from eventide.operators.ordering import block_by
from eventide.plans import sensors as s

ORACLES = [
    (s.temperature_jumps, s.TEMPERATURE_JUMPS_DUCKDB, 1),
    (s.silent_sensors, s.SILENT_SENSORS_DUCKDB, 2),
    (s.sensor_running_max, s.SENSOR_RUNNING_MAX_DUCKDB, 1),
    (s.sensor_count_windows, s.SENSOR_COUNT_WINDOWS_DUCKDB, 2),
    (s.sensor_sliding_count_avg, s.SENSOR_SLIDING_COUNT_AVG_DUCKDB, 2),
    (s.sensor_over_rows, s.SENSOR_OVER_ROWS_DUCKDB, 1),
    (s.sensor_over_range, s.SENSOR_OVER_RANGE_DUCKDB, 1),
    (s.sensor_triggered_window, s.SENSOR_TRIGGERED_WINDOW_DUCKDB, 1),
    (s.sensor_tumbling_stats, s.SENSOR_TUMBLING_STATS_DUCKDB, 2),
    (s.late_sensor_readings, s.LATE_SENSOR_READINGS_DUCKDB, 1),
    (s.window_min_temperature, s.WINDOW_MIN_TEMPERATURE_DUCKDB, 2),
    (s.sensor_reorder, s.SENSOR_REORDER_DUCKDB, 1),
]


@pytest.mark.parametrize("fn,sql,key_len", ORACLES, ids=[f.__name__ for f, _, _ in ORACLES])
def test_sensor_job_matches_reference_sql(spark, sf_dir, fn, sql, key_len):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck(sf_dir), sql),
                     key_len=key_len)


BOUNDARY = [(1, "a", 0, 20.0), (2, "a", 3, 25.0), (3, "a", 6, 25.0), (4, "a", 14, 35.0),
            (5, "a", 15, 30.0), (6, "a", 12, 19.5), (7, "b", 1, 5.0), (8, "b", 20, 4.0)]
SCHEMA = "seq long, name string, ts long, temperature double"


def test_boundary_fixture(spark):
    df = spark.createDataFrame(BOUNDARY, SCHEMA)
    jumps = [(r.name, r.prev_temperature, r.temperature) for r in s.jump_alerts(df).collect()]
    assert sorted(jumps) == [("a", 25.0, 35.0), ("a", 30.0, 19.5)]
    routed = {r.seq: r.stream for r in s.route_high_low(df).collect()}
    assert [k for k, v in routed.items() if v == "high"] == [4]
    alerts = rising_alerts(df, "name", "ts", "seq", "temperature", 10, 20, block_by("ts", 60))
    assert sorted((r.name, r.alert_ts) for r in alerts.collect()) == [("a", 10), ("b", 11)]


def test_blocked_folds_match_single_block(spark, sf_dir):
    import eventide.plans.sensors as mod
    full = rows_of_spark(s.sensor_running_max(spark, sf_dir))
    old = mod.SEQ_BLOCK
    mod.SEQ_BLOCK = 7
    try:
        small = rows_of_spark(s.sensor_running_max(spark, sf_dir))
        jumps = rows_of_spark(s.temperature_jumps(spark, sf_dir))
    finally:
        mod.SEQ_BLOCK = old
    assert_same_rows(small, full, key_len=1)
    assert_same_rows(jumps, rows_of_duck(duck(sf_dir), s.TEMPERATURE_JUMPS_DUCKDB), key_len=1)


def _rising_brute_force(rows, as_of, duration=10):
    out = []
    by = {}
    for seq, name, ts, t in rows:
        if t is not None:
            by.setdefault(name, []).append((ts, seq, t))
    for name, rs in by.items():
        timer = started = last = None
        for ts, seq, t in sorted(rs):
            if timer is not None and timer <= ts:
                out.append((name, timer, started))
                timer = None
            if last is None or t > last:
                if timer is None:
                    timer, started = ts + duration, ts
            elif t < last:
                timer = None
            last = t
        if timer is not None and timer <= as_of:
            out.append((name, timer, started))
    return out


def test_rising_alerts_match_brute_force(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").collect()
    as_of = max(r.ts for r in rows)
    want = _rising_brute_force([tuple(r) for r in rows], as_of)
    got = rows_of_spark(s.rising_temperature_alerts(spark, sf_dir))
    assert_same_rows(got, want, key_len=2)


def test_changelog_folds_to_group_stats(spark, sf_dir):
    log = s.sensor_changelog(spark, sf_dir).collect()
    state = {}
    for r in sorted(log, key=lambda r: (r.seq, r.is_add)):
        if r.is_add:
            state[r.name] = (r.cnt, r.avg_temperature)
        else:
            assert state[r.name][0] == r.cnt
    want = rows_of_duck(duck(sf_dir), s.SENSOR_GROUP_STATS_DUCKDB)
    assert_same_rows([(k, *v) for k, v in state.items()], want, key_len=1)


def test_select_filter_sql_and_csv(spark, sf_dir, tmp_path):
    a = s.sensor_select_filter(spark, sf_dir)
    b = s.sensor_select_filter_sql(spark, sf_dir)
    assert_same_rows(rows_of_spark(a), rows_of_spark(b), key_len=1)
    s.write_name_temperature_csv(a, str(tmp_path / "csv"))
    lines = spark.read.text(str(tmp_path / "csv")).collect()
    assert len(lines) == a.count()
    assert all(line.value.startswith("sensor-hq-0001,") for line in lines)


def _java_text(x):
    """Shortest text of a double with at least one decimal, for values of ordinary size."""
    return repr(float(x))


def _stored(spark, pattern):
    """Rows of the newest export that matches ``pattern`` below the session's work folder."""
    from eventide.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    newest = max(glob.glob(f"{root}/eventide/{pattern}"), key=os.path.getmtime)
    return [json.loads(line) for part in glob.glob(f"{newest}/part-*") for line in open(part)]


def test_exports(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/sensor_readings.parquet").collect()
    docs = {r.seq: json.loads(r.source) for r in s.sensor_document_export(spark, sf_dir).collect()}
    want = {r.seq: {k: v for k, v in (("name", r.name), ("ts", r.ts), ("temperature", r.temperature))
                    if v is not None} for r in rows}
    assert docs == want
    stored = [json.loads(r["source"]) for r in _stored(spark, "documents/*/sensor")]
    assert sorted(map(str, stored)) == sorted(map(str, want.values()))

    latest = {}
    for r in sorted(rows, key=lambda r: r.seq):
        if r.temperature is not None:
            latest[r.name] = _java_text(r.temperature)
    exported = s.sensor_hash_export(spark, sf_dir).collect()
    assert {(r.hash, r.field, r.value) for r in exported} == {("sensor_temp", k, v) for k, v in latest.items()}
    assert {r["field"]: r["value"] for r in _stored(spark, "hashes/*/sensor_temp")} == latest


def test_window_apply_median_and_partition_map(spark):
    import pandas as pd

    from eventide.operators.windows import partition_map, window_apply
    df = spark.createDataFrame(BOUNDARY, SCHEMA)

    def median(pdf):
        return pd.DataFrame({"name": [pdf["name"].iloc[0]],
                             "window_start": [pdf["window_start"].iloc[0]],
                             "median": [float(pdf["temperature"].median())]})
    got = window_apply(df, ["name"], F.col("ts"), 10, median,
                       "name string, window_start long, median double").collect()
    assert sorted((r.name, r.window_start, r.median) for r in got) == [
        ("a", 0, 25.0), ("a", 10, 30.0), ("b", 0, 5.0), ("b", 20, 4.0)]

    def tag(part, pdf):
        return pdf.assign(part=part)
    out = partition_map(df, tag, SCHEMA + ", part int", setup=lambda pid: pid).collect()
    assert len(out) == len(BOUNDARY) and all(r.part is not None for r in out)
