import os
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from eventide.plans import broker, clickstream, sensors
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming.ranking import rank_windows
from eventide.streaming.stateful import (ALERT_SCHEMA, BATCH_READINGS, FIRST_OF_EACH_KIND, jump_alerts_in_order,
                                         jump_alerts_stream, jump_rule, rocksdb_state, run_to_files)


def test_jump_alerts_stream_survives_restart(spark, sf_dir, tmp_path):
    table = pq.read_table(f"{sf_dir}/sensor_readings.parquet").sort_by("seq")
    src = tmp_path / "src"
    os.makedirs(src)
    cut = table.num_rows // 2
    pq.write_table(table.slice(0, cut), src / "part-0.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def stream():
        return (spark.readStream.schema(SCHEMAS["sensor_readings"])
                .option("maxFilesPerTrigger", 1).parquet(str(src)))
    run_to_files(jump_alerts_stream(stream()), out, ckpt)
    pq.write_table(table.slice(cut), src / "part-1.parquet")
    run_to_files(jump_alerts_stream(stream()), out, ckpt)
    got = rows_of_spark(spark.read.parquet(out))
    want = rows_of_spark(sensors.temperature_jumps(spark, sf_dir))
    assert want
    assert_same_rows(got, want, key_len=1)


def test_jump_alerts_in_several_ranges(spark, sf_dir, tmp_path):
    readings = read_table(spark, sf_dir, "sensor_readings").orderBy("temperature")
    jump_alerts_in_order(readings, str(tmp_path / "all"), batch_readings=3000)
    got = rows_of_spark(spark.read.parquet(str(tmp_path / "all/alerts")))
    assert_same_rows(got, rows_of_spark(sensors.temperature_jumps(spark, sf_dir)), key_len=1)
    assert len(os.listdir(tmp_path / "all/checkpoint/commits")) > 3
    jump_alerts_in_order(readings.limit(0), str(tmp_path / "none"))
    assert spark.read.schema(ALERT_SCHEMA).parquet(str(tmp_path / "none/alerts")).count() == 0


def test_jump_rule_holds_few_bytes_of_a_reading(spark):
    """A sensor may have all readings of a micro-batch, so these set how large a micro-batch can be."""
    n, last, reading = 100_000, CountedValue(), Row("seq", "name", "temperature")
    rows = (reading(seq, "s", 20.0) for seq in range(n, 0, -1))
    tracemalloc.start()
    try:
        assert list(jump_rule(10.0).handle(("s",), rows, {"last": last})) == []
        assert tracemalloc.get_traced_memory()[1] / n * BATCH_READINGS < 1e9 and BATCH_READINGS >= 1 << 23
    finally:
        tracemalloc.stop()
    assert last.value == (n, 20.0)


def test_late_reading_fails_the_jump_alerts(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))

    def deliver(seq):
        spark.createDataFrame([(seq, "s", 0, 20.0)], SCHEMAS["sensor_readings"]).write.mode("append").parquet(src)
        run_to_files(jump_alerts_stream(spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(src)), out, ckpt)
    deliver(5)
    with pytest.raises(StreamingQueryException, match="reading 4 of s arrived after reading 5"):
        deliver(4)


def test_hot_items_stream_of_one_file(spark, small_dir):
    got = rows_of_spark(clickstream.hot_items_stream(spark, small_dir))
    assert_same_rows(got, rows_of_spark(clickstream.hot_items(spark, small_dir)), key_len=2)


def test_hot_items_stream_of_many_files_in_any_order(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/user_behavior.parquet").sort_by([("ts", "descending")])
    folder, part = tmp_path / "user_behavior.parquet", -(-table.num_rows // 3)
    os.makedirs(folder)
    for k in (1, 0, 2):  # neither the files nor the rows come in order
        pq.write_table(table.slice(k * part, part), folder / f"part-{k}.parquet")
        os.utime(folder / f"part-{k}.parquet", (1e9 + 7 * k % 5, 1e9 + 7 * k % 5))
    got = rows_of_spark(clickstream.hot_items_stream(spark, str(tmp_path), files_per_trigger=1))
    assert_same_rows(got, rows_of_spark(clickstream.hot_items(spark, small_dir)), key_len=2)


def test_window_is_ranked_when_it_closes(spark, tmp_path):
    """A ranking appears once the watermark has passed the window, and stays as it is."""
    root, schema = str(tmp_path), "key long, counts boolean, ts long"
    spark.createDataFrame([], schema).write.parquet(f"{root}/end")

    def after(*rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/in")
        rank_windows(spark.readStream.schema(schema).parquet(f"{root}/in"), root, 60, 600, 300, 1)
        ranked = spark.read.schema("window_end long, key long, cnt long").parquet(f"{root}/ranked")
        return sorted(map(tuple, ranked.drop("batch_id").collect()))
    assert after((1, True, 10), (1, True, 20), (2, True, 30), (3, False, 40)) == []
    assert after((2, True, 350)) == []
    assert after((2, True, 361)) == [(300_000, 1, 2)]
    assert after((1, True, 5), (9, True, 700)) == [(300_000, 1, 2), (600_000, 2, 3)]


def test_windows_without_later_counts_close_and_take_no_state(spark, tmp_path):
    root, schema = str(tmp_path), "key long, counts boolean, ts long"
    spark.createDataFrame([], schema).write.parquet(f"{root}/end")
    for row in ((1, True, 10), (2, False, 2000)):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{root}/in")
        rank_windows(spark.readStream.schema(schema).parquet(f"{root}/in"), root, 60, 600, 300, 1)
    ranked = spark.read.schema("window_end long, key long, cnt long").parquet(f"{root}/ranked").drop("batch_id")
    assert sorted(map(tuple, ranked.collect())) == [(300_000, 1, 1), (600_000, 1, 1)]
    assert os.listdir(f"{root}/checkpoint/state") == ["0"]  # only the counts per slide are kept


def test_state_settings_hold_only_within(spark):
    """Keys in state are not counted on each write, and the session's own settings come back."""
    count_keys, provider = (f"spark.sql.streaming.stateStore.{x}" for x in ("rocksdb.trackTotalNumberOfRows", "providerClass"))
    before = spark.conf.get(provider)
    with rocksdb_state(spark):
        assert spark.conf.get(count_keys) == "false" and "RocksDB" in spark.conf.get(provider)
    assert spark.conf.get(count_keys, None) is None and spark.conf.get(provider) == before


class CountedValue:
    """A value state that counts the messages to Spark."""

    def __init__(self):
        self.value, self.calls = None, 0

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_first_events_of_a_key_cost_two_messages(spark):
    first = CountedValue()

    def after(*events):  # made-up order steps
        rows = [Row(key="o", kind=kind, at=at, id=event, value=at) for kind, at, event in events]
        first.calls = 0
        return sorted((r.kind, r.at, r.id) for r in FIRST_OF_EACH_KIND.handle(("o",), iter(rows), {"first": first}))
    assert after(("paid", 5, "b"), ("paid", 5, "a"), ("created", 7, "c"), ("shipped", 9, "d")) == [
        ("created", 7, "c"), ("paid", 5, "a"), ("shipped", 9, "d")]
    assert first.calls == 2
    assert after(("paid", 6, "e"), ("created", 1, "f")) == [("created", 1, "f")]
    assert after(("created", 2, "g")) == [] and first.calls == 1


def same_progress(got, sf_dir):
    """DuckDB gives a struct as its fields in the order of their names."""
    named = [(key, status, tuple((("born_ts", ts), ("step", step)) for step, ts in steps), late)
             for key, status, steps, late in rows_of_spark(got)]
    assert_same_rows(named, rows_of_duck(duck(sf_dir), broker.ORDER_PROGRESS_DUCKDB), key_len=1)


def test_order_progress(spark, sf_dir):
    same_progress(broker.order_progress(spark, sf_dir), sf_dir)


def test_order_progress_over_files_and_restarts(spark, small_dir, tmp_path):
    """The latest messages come first, and the job stops after each file."""
    table = pq.read_table(f"{small_dir}/messages.parquet").sort_by([("store_ts", "descending")])
    part = -(-table.num_rows // 3)
    os.makedirs(tmp_path / "in")
    for k in range(3):
        pq.write_table(table.slice(k * part, part), tmp_path / "in" / f"part-{k}.parquet")
        got = broker.follow_orders(spark.readStream.schema(SCHEMAS["messages"]).parquet(str(tmp_path / "in")), str(tmp_path))
    same_progress(got, small_dir)
