"""Alert rules that run on event-time timers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import running
from eventide.operators.timers import fire_timers


def rising_alerts(readings: DataFrame, key: str, ts: str, seq: str, value: str,
                  duration: int, as_of: int, block: Column) -> DataFrame:
    """Alerts ``(name, alert_ts, started_ts)`` when a value keeps rising for ``duration``.

    A rise sets a timer if none is pending, a fall cancels it and an equal value
    changes nothing. Readings with a null value are ignored; order is ``(ts, seq)``
    per key. Timers still pending after the last reading fire if due by ``as_of``.
    """
    vals = readings.where(F.col(value).isNotNull()).select(
        F.col(key).alias("name"), F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col(value).alias("value"))
    steps = running(vals, ["name"], ["ts", "seq"], block,
                    [("_prev", "max", F.struct("ts", "seq", "value"))], inclusive=False)
    before = F.col("_prev.value")
    rises = F.col("_prev").isNull() | (F.col("value") > before)
    return fire_timers(steps, "name", "ts", "seq", F.when(rises, F.col("ts") + duration), F.col("value") < before,
                       as_of, block).select("name", F.col("fired_ts").alias("alert_ts"), F.col("set_ts").alias("started_ts"))


def silence_alerts(readings: DataFrame, key: str, ts: str, seq: str, duration: int, as_of: int,
                   block: Column) -> DataFrame:
    """``(key, fired_ts, set_ts)`` whenever a key sends nothing for ``duration``: every reading sets the timer anew."""
    return fire_timers(readings, key, ts, seq, F.col(ts) + duration, F.lit(True), as_of, block).select(
        key, "fired_ts", "set_ts")
