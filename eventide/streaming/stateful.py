"""Stateful streaming operators: per-key state kept in the query checkpoint.

:func:`keyed_state` runs any rule over the rows of each key, with values, lists
and maps that outlive a micro-batch and a stop and restart of the query. The
temperature jumps and the first event of each order step are such rules.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.streaming.views import upsert_batches_sink

ALERT_SCHEMA = "seq long, name string, prev_temperature double, temperature double"
READING_SCHEMA = "seq long, name string, temperature double"
#: Readings in one micro-batch. One task may get all of them if they are of one sensor; it holds some 80 bytes of each.
BATCH_READINGS = 1 << 23
#: State lies in RocksDB. Its keys are not counted: only progress reports show that, and it costs a lookup for each write.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Rule:
    """What happens to the rows of a key.

    ``state`` names the states that a key has: ``("value", schema)``, ``("list",
    schema)`` or ``("map", key schema, value schema)``. ``handle(key, rows, state)``
    gets the key as a tuple, its rows of a micro-batch in no certain order, and
    Spark's state objects by name; it yields rows with the columns of ``output``.
    Each call of a state object is a message to Spark, so a rule for very many
    keys does best with one value that it reads and writes once.
    """

    state: dict[str, tuple[str, ...]]
    handle: Callable[[tuple, Iterator[Row], dict], Iterator[Row]]
    output: str


class _Processor(StatefulProcessor):
    def __init__(self, rule: Rule) -> None:
        self.rule = rule

    def init(self, handle) -> None:
        makers = {"value": handle.getValueState, "list": handle.getListState, "map": handle.getMapState}
        self.state = {name: makers[kind](name, *schemas) for name, (kind, *schemas) in self.rule.state.items()}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self.rule.handle(key, rows, self.state)

    def close(self) -> None:
        pass


def keyed_state(rows: DataFrame, keys: Sequence[str], rule: Rule) -> DataFrame:
    """The stream that ``rule`` makes of the stream ``rows``; start it within :func:`rocksdb_state`."""
    return rows.groupBy(*keys).transformWithState(_Processor(rule), rule.output, "Append", "None")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, which named states need and which spills to disk."""
    before = {name: spark.conf.get(name, None) for name in ROCKSDB}
    for name, value in ROCKSDB.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def jump_rule(threshold: float) -> Rule:
    """Alert when a reading differs from the last one by at least ``threshold``."""
    alert = Row("seq", "name", "prev_temperature", "temperature")

    def handle(key: tuple, rows: Iterator[Row], state: dict) -> Iterator[Row]:
        seqs, temperatures = array("q"), array("d")
        for row in rows:
            seqs.append(row.seq)
            temperatures.append(row.temperature)
        order = np.argsort(seqs, kind="stable")
        seqs, temperatures = np.asarray(seqs)[order], np.asarray(temperatures)[order]
        last_seq, last = state["last"].get() or (None, None)
        if last_seq is not None and seqs[0] < last_seq:
            raise ValueError(f"reading {seqs[0]} of {key[0]} arrived after reading {last_seq}")
        before = np.concatenate([[np.nan if last is None else last], temperatures[:-1]])
        state["last"].update((int(seqs[-1]), float(temperatures[-1])))
        for i in np.flatnonzero(np.abs(temperatures - before).round(1) >= threshold):
            yield alert(int(seqs[i]), key[0], float(before[i]), float(temperatures[i]))
    return Rule({"last": ("value", "seq long, temperature double")}, handle, ALERT_SCHEMA)


def jump_alerts_stream(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Streaming jump alerts; input must arrive in ``seq`` order across micro-batches.

    A late reading fails the query, as alerts already given could be wrong.
    :func:`jump_alerts_in_order` brings a table into that order.
    """
    present = readings.where("temperature IS NOT NULL").select("seq", "name", "temperature")
    return keyed_state(present, ["name"], jump_rule(threshold))


FIRST_SCHEMA = "key string, kind string, at long, id string, value long"


def _first_of_each_kind(key: tuple, rows: Iterator[Row], state: dict) -> Iterator[Row]:
    stored = state["first"].get()
    first = {kind: (at, event) for kind, at, event in stored[0]} if stored else {}
    earlier = {}
    for row in rows:
        if row.kind not in first or (row.at, row.id) < first[row.kind]:
            first[row.kind], earlier[row.kind] = (row.at, row.id), row
    if earlier:
        state["first"].update(([(kind, *event) for kind, event in first.items()],))
    yield from earlier.values()


#: The first event of each kind that a key has, by (at, id). An earlier one that comes later replaces it.
FIRST_OF_EACH_KIND = Rule({"first": ("value", "events array<struct<kind: string, at: long, id: string>>")},
                          _first_of_each_kind, FIRST_SCHEMA)


def run_to_files(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Drain a stream into Parquet files; the file sink's log makes the output exactly-once."""
    with rocksdb_state(stream.sparkSession):
        query = (stream.writeStream.format("parquet").option("path", path)
                 .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def run_to_view(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Drain a stream into a folder for :func:`eventide.streaming.views.latest_per_key`."""
    with rocksdb_state(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(upsert_batches_sink(path)).option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def jump_alerts_in_order(readings: DataFrame, root: str, threshold: float = 10.0,
                         batch_readings: int = BATCH_READINGS) -> None:
    """Stream a table through :func:`jump_alerts_stream` into ``root``/alerts, whatever the order of its files.

    A copy sorted by ``seq`` is delivered in ranges of about ``batch_readings``
    rows. The query drains each range before the next one is written, so no
    reading comes late and a busy sensor's share of a micro-batch stays bounded.
    """
    spark, feed = readings.sparkSession, f"{root}/feed"
    (readings.where("temperature IS NOT NULL").select("seq", "name", "temperature")
     .repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(f"{root}/sorted"))
    arrivals = spark.read.schema(READING_SCHEMA).parquet(f"{root}/sorted")
    ranges = arrivals.count() // batch_readings + 1
    last_seqs = arrivals.select(F.percentile_approx(
        "seq", [k / ranges for k in range(1, ranges + 1)], 10 * ranges)).first()[0] or [0]
    for before, last in pairwise([-(1 << 63) - 1, *sorted(set(last_seqs))]):
        arrivals.where(F.col("seq").between(before + 1, last)).write.mode("append").parquet(feed)
        run_to_files(jump_alerts_stream(spark.readStream.schema(READING_SCHEMA).parquet(feed), threshold),
                     f"{root}/alerts", f"{root}/checkpoint")
