"""Sensor-stream jobs over ``sensor_readings`` (seq = arrival order, ts = event time in seconds).

Order-dependent results (previous reading, running maximum, count windows,
row frames) are computed with blocked running folds and joins on per-sensor
row numbers, so the one sensor that carries a large share of all readings is
still processed by many tasks. Jobs that depend only on event time are plain
aggregations with partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import (java_split, java_string_hash, java_string_hash_udf,
                                        shortest_double_text)
from eventide.operators.alerts import rising_alerts, silence_alerts
from eventide.operators.ordering import block_by, number_rows, running, watermark_before
from eventide.operators.windows import tumbling_start
from eventide.session import work_dir
from eventide.sources.sinks import DocumentWriter, HashWriter, write_documents, write_hash
from eventide.sources.tables import read_table

SEQ_BLOCK = 1 << 20      # readings per arrival block
TS_BLOCK = 60            # seconds of event time per block


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _seq_block() -> F.Column:
    return block_by("seq", SEQ_BLOCK)


def _ts_block() -> F.Column:
    return block_by("ts", TS_BLOCK)


# --- previous-reading and running-state jobs --------------------------------------------

def jump_alerts(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Consecutive non-null readings of a sensor (seq order) differing by at least ``threshold``."""
    vals = readings.where(F.col("temperature").isNotNull())
    prev = running(vals, ["name"], ["seq"], _seq_block(),
                   [("_prev", "max", F.struct("seq", "temperature"))], inclusive=False)
    diff = F.round(F.abs(F.col("temperature") - F.col("_prev.temperature")), 1)
    return (prev.where(F.col("_prev").isNotNull() & (diff >= F.lit(threshold)))
            .select("seq", "name", F.col("_prev.temperature").alias("prev_temperature"),
                    "temperature"))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when consecutive readings of a sensor differ by at least ten degrees."""
    return jump_alerts(_readings(spark, data_dir))


TEMPERATURE_JUMPS_DUCKDB = """
WITH v AS (SELECT seq, name, temperature,
                  lag(temperature) OVER (PARTITION BY name ORDER BY seq) AS prev
           FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT seq, name, prev AS prev_temperature, temperature FROM v
WHERE prev IS NOT NULL AND round(abs(temperature - prev), 1) >= 10
"""


def rising_temperature_alerts(spark: SparkSession, data_dir: str,
                              duration_s: int = 10) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for ten seconds of event time."""
    readings = _readings(spark, data_dir)
    return rising_alerts(readings, "name", "ts", "seq", "temperature", duration_s, _last_ts(readings), _ts_block())


def _last_ts(readings: DataFrame) -> int:
    """Event time at the end of the table."""
    return readings.agg(F.max("ts")).first()[0] or 0


def silent_sensors(spark: SparkSession, data_dir: str, duration_s: int = 10) -> DataFrame:
    """Report every time a sensor stays silent for ten seconds of event time."""
    readings = _readings(spark, data_dir)
    return silence_alerts(readings, "name", "ts", "seq", duration_s, _last_ts(readings), _ts_block())


SILENT_SENSORS_DUCKDB = """
SELECT name, ts + 10 AS fired_ts, ts AS set_ts
FROM (SELECT name, ts, lead(ts) OVER (PARTITION BY name ORDER BY ts, seq) AS next_ts, max(ts) OVER () AS last_ts
      FROM sensor_readings)
WHERE ts + 10 <= coalesce(next_ts, last_ts)
"""


def sensor_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running highest temperature per sensor in arrival order, with the reading holding it."""
    readings = _readings(spark, data_dir)
    best = F.when(F.col("temperature").isNotNull(),
                  F.struct(F.col("temperature").alias("t"), (-F.col("seq")).alias("neg_seq")))
    out = running(readings, ["name"], ["seq"], _seq_block(), [("_max", "max", best)])
    return out.select("seq", "name", "ts", F.col("_max.t").alias("max_temperature"),
                      (-F.col("_max.neg_seq")).alias("max_seq"))


SENSOR_RUNNING_MAX_DUCKDB = """
SELECT seq, name, ts,
       max(temperature) OVER w AS max_temperature,
       arg_min(seq, (-temperature, seq)) FILTER (WHERE temperature IS NOT NULL) OVER w AS max_seq
FROM sensor_readings
WINDOW w AS (PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def retract_changelog(readings: DataFrame) -> DataFrame:
    """Per-sensor count and mean as a retract stream: (old, is_add=false), (new, is_add=true)."""
    state = running(readings, ["name"], ["seq"], _seq_block(),
                    [("cnt", "count", F.lit(1)), ("_s", "sum", F.col("temperature")),
                     ("_c", "count", F.col("temperature"))])
    state = state.withColumn("avg_temperature", F.try_divide(F.col("_s"), F.col("_c")))
    prev = running(state, ["name"], ["seq"], _seq_block(),
                   [("_old", "max", F.struct("seq", "cnt", "avg_temperature"))], inclusive=False)
    rows = F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("_old.cnt").alias("cnt"),
                 F.col("_old.avg_temperature").alias("avg_temperature")),
        F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("cnt"),
                 F.col("avg_temperature").alias("avg_temperature")))
    exploded = prev.select("seq", "name", F.inline(
        F.filter(rows, lambda r: r["cnt"].isNotNull())))
    return exploded.select("seq", "is_add", "name", F.col("cnt").cast("long"), "avg_temperature")


def sensor_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor count and mean temperature published as a retract changelog."""
    return retract_changelog(_readings(spark, data_dir))


# --- count windows and row frames --------------------------------------------------------

def _numbered(readings: DataFrame, order: list[str], block) -> DataFrame:
    return number_rows(readings, ["name"], order, block, name="n")


def sensor_count_windows(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Tumbling count windows of fifteen readings per sensor; an incomplete tail never fires."""
    numbered = _numbered(_readings(spark, data_dir), ["seq"], _seq_block())
    window_no = (F.floor((F.col("n") - 1) / size) + 1).cast("long")
    return (numbered.groupBy("name", window_no.alias("window_no"))
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.max("temperature").alias("max_temperature"),
                 F.avg("temperature").alias("avg_temperature"))
            .where(F.col("_rows") == size).drop("_rows"))


SENSOR_COUNT_WINDOWS_DUCKDB = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS n FROM sensor_readings)
SELECT name, (n - 1) // 15 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM n GROUP BY ALL HAVING count(*) = 15
"""


def sensor_sliding_count_avg(spark: SparkSession, data_dir: str, size: int = 10,
                             slide: int = 2) -> DataFrame:
    """At every second reading of a sensor, the mean temperature of its last ten readings."""
    numbered = _numbered(_readings(spark, data_dir), ["seq"], _seq_block())
    # Reading n lies in the windows emitted at multiples of ``slide`` in [n, n + size - 1].
    first = F.col("n") + F.pmod(F.lit(slide) - F.pmod(F.col("n"), F.lit(slide)), F.lit(slide))
    targets = F.sequence(first, F.col("n") + size - 1, F.lit(slide).cast("long"))
    spread = numbered.select("name", "n", "seq", "temperature",
                             F.explode(F.filter(targets, lambda e: e >= first)).alias("e"))
    return (spread.groupBy("name", F.col("e").alias("n"))
            .agg(F.max(F.when(F.col("n") == F.col("e"), F.col("seq"))).alias("seq"),
                 F.avg("temperature").alias("avg_temperature"))
            .where(F.col("seq").isNotNull()))


SENSOR_SLIDING_COUNT_AVG_DUCKDB = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS n FROM sensor_readings)
SELECT name, n, seq,
       avg(temperature) OVER (PARTITION BY name ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
         AS avg_temperature
FROM n QUALIFY n % 2 = 0
"""


def sensor_over_rows(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Count and mean over each reading and the two before it, by event time per sensor."""
    numbered = _numbered(_readings(spark, data_dir), ["ts", "seq"], _ts_block())
    spread = numbered.select(
        "name", "n", "seq", "ts", "temperature",
        F.explode(F.sequence(F.col("n"), F.col("n") + preceding)).alias("target"))
    own = F.when(F.col("n") == F.col("target"), F.struct("seq", "ts"))
    return (spread.groupBy("name", "target")
            .agg(F.max(own).alias("_own"), F.count(F.lit(1)).alias("cnt"),
                 F.avg("temperature").alias("avg_temperature"))
            .where(F.col("_own").isNotNull())
            .select(F.col("_own.seq").alias("seq"), "name", F.col("_own.ts").alias("ts"), "cnt",
                    "avg_temperature"))


SENSOR_OVER_ROWS_DUCKDB = """
SELECT seq, name, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY name ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sensor_over_range(spark: SparkSession, data_dir: str, span_s: int = 10) -> DataFrame:
    """Count and mean of the same sensor's readings in the ten seconds up to each reading.

    Readings are first summed per (sensor, second); each second's sums are
    then added to the next ``span_s`` seconds, so the work is keyed by
    (sensor, second) and never by sensor alone.
    """
    readings = _readings(spark, data_dir)
    per_second = readings.groupBy("name", "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("temperature").alias("_s"),
        F.count("temperature").alias("_c"))
    spread = per_second.select("name", "_n", "_s", "_c", F.explode(
        F.sequence(F.col("ts"), F.col("ts") + span_s)).alias("ts"))
    frames = spread.groupBy("name", "ts").agg(
        F.sum("_n").alias("cnt"), F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    return (readings.select("seq", "name", "ts").join(frames, ["name", "ts"])
            .select("seq", "name", "ts", "cnt",
                    F.try_divide(F.col("_s"), F.col("_c")).alias("avg_temperature")))


SENSOR_OVER_RANGE_DUCKDB = """
SELECT seq, name, ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY name ORDER BY ts RANGE BETWEEN 10 PRECEDING AND CURRENT ROW)
"""


def sensor_triggered_window(spark: SparkSession, data_dir: str, fire_at: float = 40.0,
                            keep: int = 5) -> DataFrame:
    """When a reading reaches forty degrees, summarise that sensor's last five readings."""
    numbered = _numbered(_readings(spark, data_dir), ["seq"], _seq_block())
    fires = numbered.where(F.col("temperature") >= fire_at).select(
        F.col("seq").alias("fire_seq"), "name",
        F.explode(F.sequence(F.greatest(F.col("n") - keep + 1, F.lit(1)), F.col("n")))
        .alias("n"))
    return (fires.join(numbered.select("name", "n", "temperature"), ["name", "n"])
            .groupBy("fire_seq", "name")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
                 F.max("temperature").alias("max_temperature"))
            .withColumnRenamed("fire_seq", "seq"))


SENSOR_TRIGGERED_WINDOW_DUCKDB = """
SELECT seq, name, count(*) OVER w AS readings, avg(temperature) OVER w AS avg_temperature,
       max(temperature) OVER w AS max_temperature
FROM sensor_readings
WINDOW w AS (PARTITION BY name ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY temperature >= 40
"""


# --- event-time windows, watermarks and lateness ----------------------------------------

def sensor_tumbling_stats(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Reading count and mean temperature per sensor and 10 s tumbling window."""
    start = tumbling_start(F.col("ts"), size_s)
    return (_readings(spark, data_dir).groupBy("name", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temperature"))
            .select("name", "window_start", (F.col("window_start") + size_s).alias("window_end"),
                    "cnt", "avg_temperature"))


SENSOR_TUMBLING_STATS_DUCKDB = """
SELECT name, (ts // 10) * 10 AS window_start, (ts // 10) * 10 + 10 AS window_end,
       count(*) AS cnt, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY ALL
"""


def _judged_readings(readings: DataFrame, delay_s: int, size_s: int,
                     lateness_s: int) -> DataFrame:
    with_wm = watermark_before(readings, "seq", F.col("ts"), delay_s, SEQ_BLOCK)
    start = tumbling_start(F.col("ts"), size_s)
    entered = F.col("wm").isNull() | (F.col("wm") < start + size_s + lateness_s)
    return with_wm.withColumn("window_start", start).withColumn("entered", entered)


def window_min_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15 s window, 2 s disorder, 1 min allowed lateness."""
    judged = _judged_readings(_readings(spark, data_dir), 2, 15, 60)
    coldest = F.min(F.struct("temperature", "seq", "ts"))
    return (judged.where(F.col("entered") & F.col("temperature").isNotNull())
            .groupBy("name", "window_start").agg(coldest.alias("_c"))
            .select("name", "window_start", F.col("_c.seq").alias("seq"),
                    F.col("_c.ts").alias("ts"), F.col("_c.temperature").alias("temperature")))


def late_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings too late for their 15 s window even with one minute of allowed lateness."""
    judged = _judged_readings(_readings(spark, data_dir), 2, 15, 60)
    return judged.where(~F.col("entered")).select("seq", "name", "ts", "temperature")


LATE_SENSOR_READINGS_DUCKDB = """
WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 2 AS wm FROM sensor_readings)
SELECT seq, name, ts, temperature FROM w WHERE wm >= (ts // 15) * 15 + 15 + 60
"""

WINDOW_MIN_TEMPERATURE_DUCKDB = """
WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 2 AS wm FROM sensor_readings),
e AS (SELECT * FROM w WHERE (wm IS NULL OR wm < (ts // 15) * 15 + 75) AND temperature IS NOT NULL)
SELECT name, (ts // 15) * 15 AS window_start,
       arg_min(seq, (temperature, seq)) AS seq, arg_min(ts, (temperature, seq)) AS ts,
       min(temperature) AS temperature
FROM e GROUP BY ALL
"""


def sensor_reorder(spark: SparkSession, data_dir: str, delay_s: int = 2) -> DataFrame:
    """Release readings in event-time order once the watermark passes; drop those behind it."""
    with_wm = watermark_before(_readings(spark, data_dir), "seq", F.col("ts"), delay_s, SEQ_BLOCK)
    released = with_wm.where(F.col("wm").isNull() | (F.col("ts") >= F.col("wm")))
    numbered = number_rows(released.drop("wm"), ["name"], ["ts", "seq"], _ts_block(), "out_pos")
    return numbered.select("seq", "name", "ts", "temperature", "out_pos")


SENSOR_REORDER_DUCKDB = """
WITH w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 2 AS wm FROM sensor_readings),
r AS (SELECT * FROM w WHERE wm IS NULL OR ts >= wm)
SELECT seq, name, ts, temperature, row_number() OVER (PARTITION BY name ORDER BY ts, seq) AS out_pos
FROM r
"""


# --- routing, projections and user functions --------------------------------------------

def route_high_low(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tag each reading ``high`` (above the threshold) or ``low`` (everything else, null too)."""
    high = F.coalesce(F.col("temperature") > F.lit(threshold), F.lit(False))
    return readings.withColumn("stream", F.when(high, F.lit("high")).otherwise(F.lit("low")))


def warning_comap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge high-temperature warnings and normal readings, two shapes, into one status stream."""
    routed = route_high_low(_readings(spark, data_dir))
    warnings = routed.where(F.col("stream") == "high").select(
        "seq", "name", "temperature", F.lit("high temp warning").alias("status"))
    normal = routed.where(F.col("stream") == "low").select(
        "seq", "name", F.lit("normal").alias("status"))
    return warnings.unionByName(normal, allowMissingColumns=True).select(
        "seq", "name", F.col("temperature").cast("double"), "status")


def sensor_name_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the 32-bit Java string hash of its sensor name (registered for SQL)."""
    spark.udf.register("java_string_hash", java_string_hash_udf)
    readings = _readings(spark, data_dir)
    return readings.select("seq", "name", "ts", java_string_hash("name").alias("name_hash"))


NAME_PIECES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION name_pieces(name STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN SELECT pos, col AS word, length(col) AS length
FROM (SELECT posexplode(CASE
        WHEN name = '' THEN array('')
        WHEN regexp_replace(name, '-+$', '') = '' THEN CAST(array() AS ARRAY<STRING>)
        ELSE split(regexp_replace(name, '-+$', ''), '-', -1) END))
"""


def register_name_pieces(spark: SparkSession) -> None:
    """Register ``name_pieces(name)``, a SQL table function for lateral use."""
    spark.sql(NAME_PIECES_FUNCTION)


def sensor_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading joined laterally to the hyphen-separated pieces of its name and their lengths."""
    register_name_pieces(spark)
    readings = _readings(spark, data_dir)
    pieces = readings.select("seq", "name", "ts", F.posexplode(java_split("name", "-")))
    return pieces.select("seq", "name", "ts", F.col("pos").cast("int"),
                         F.col("col").alias("word"), F.length("col").alias("length"))


def sensor_select_filter(spark: SparkSession, data_dir: str,
                         sensor: str = "sensor-hq-0001") -> DataFrame:
    """Readings of one sensor, null temperatures included, selected from a view and written as CSV."""
    _readings(spark, data_dir).createOrReplaceTempView("sensor_readings")
    selected = spark.table("sensor_readings").where(F.col("name") == sensor).select("seq", "name", "temperature")
    write_name_temperature_csv(selected, f"{work_dir(spark, 'sensor_select_filter')}/csv")
    return selected


def sensor_select_filter_sql(spark: SparkSession, data_dir: str,
                             sensor: str = "sensor-hq-0001") -> DataFrame:
    """The same selection as a SQL query over a registered view."""
    _readings(spark, data_dir).createOrReplaceTempView("sensor_readings")
    return spark.sql("SELECT seq, name, temperature FROM sensor_readings WHERE name = :sensor",
                     args={"sensor": sensor})


def write_name_temperature_csv(selected: DataFrame, path: str) -> None:
    """Write ``name,temperature`` lines without a header; a null is an empty field."""
    (selected.select("name", "temperature").write.mode("overwrite")
     .option("header", "false").option("nullValue", "").csv(path))


def sensor_group_stats_batch(readings: DataFrame) -> DataFrame:
    return readings.groupBy("name").agg(F.count(F.lit(1)).alias("cnt"),
                                        F.avg("temperature").alias("avg_temperature"))


SENSOR_GROUP_STATS_DUCKDB = """
SELECT name, count(*) AS cnt, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY name
"""

SENSOR_AVG_DUCKDB = """
SELECT name, avg(temperature) AS avg_temperature FROM sensor_readings GROUP BY name
"""


def latest_temperatures(readings: DataFrame) -> DataFrame:
    """Last non-null reading per sensor in arrival order."""
    return (readings.where(F.col("temperature").isNotNull()).groupBy("name")
            .agg(F.max_by("temperature", "seq").alias("temperature")))


LATEST_TEMPERATURE_DUCKDB = """
SELECT name, arg_max(temperature, seq) AS temperature FROM sensor_readings
WHERE temperature IS NOT NULL GROUP BY name
"""


def sensor_hash_export(spark: SparkSession, data_dir: str,
                       writer_factory: Callable[[], HashWriter] | None = None) -> DataFrame:
    """Store the latest temperature per sensor as text fields of the hash ``sensor_temp``."""
    latest = latest_temperatures(_readings(spark, data_dir))
    fields = latest.select(F.lit("sensor_temp").alias("hash"), F.col("name").alias("field"),
                           shortest_double_text("temperature").alias("value"))
    write_hash(fields, "sensor_temp", "field", "value", writer_factory)
    return fields


def sensor_document_export(spark: SparkSession, data_dir: str,
                           writer_factory: Callable[[], DocumentWriter] | None = None) -> DataFrame:
    """Append every reading to the index ``sensor`` as a document without an id or null fields."""
    documents = _readings(spark, data_dir).select(
        "seq", F.to_json(F.struct("name", "ts", "temperature")).alias("source"))
    write_documents(documents, "sensor", "source", writer_factory)
    return documents


def median_of(values: Column) -> Column:
    """The exact median of an array's non-null numbers, null if there are none."""
    ordered = F.sort_array(F.filter(values, lambda x: x.isNotNull()))
    middle = F.transform(F.array(ordered), lambda v: (
        F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2)
    return middle[0]


def sensor_window_function(spark: SparkSession, data_dir: str, size_s: int = 15,
                           function: Callable[[Column], Column] = median_of) -> DataFrame:
    """``function`` over the temperatures of all readings of each sensor and tumbling window."""
    start = F.floor(F.col("ts") / size_s) * size_s
    return (read_table(spark, data_dir, "sensor_readings").groupBy("name", start.alias("window_start"))
            .agg(F.collect_list(F.struct("temperature")).alias("rows"))
            .select("name", "window_start", F.size("rows").cast("long").alias("readings"),
                    function(F.col("rows.temperature")).alias("median_temperature")))


SENSOR_WINDOW_MEDIANS_DUCKDB = """
SELECT name, ts // 15 * 15 AS window_start, count(*) AS readings, median(temperature) AS median_temperature
FROM sensor_readings GROUP BY ALL
"""
