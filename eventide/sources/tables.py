"""Declared schemas of the input tables and a loader that applies them.

Every job reads its input with a declared schema rather than trusting what a
file says about itself, so a changed writer fails loudly at the scan and
column pruning / filter pushdown work against known types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAYER_FIELDS = [
    ("id", _L), ("country_en", _S), ("country", _S), ("code", _S),
    ("display_affiliation", _S), ("display_name", _S), ("draft", _I),
    ("school_type", _S), ("weight", _S), ("play_year", _I), ("jersey_no", _S),
    ("birth_day", _L), ("birth_day_str", _S), ("display_name_en", _S),
    ("position", _S), ("height_value", _D), ("player_id", _S), ("team_city", _S),
    ("team_city_en", _S), ("team_name", _S), ("team_name_en", _S),
    ("team_conference", _S), ("team_conference_en", _S), ("age", _I),
    ("version", _L),
]

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("user_id", _L), ("item_id", _L), ("category_id", _I),
                             ("behavior", _S), ("ts", _L)),
    "access_lines": _schema(("line_no", _L), ("line", _S)),
    "sensor_readings": _schema(("seq", _L), ("name", _S), ("ts", _L), ("temperature", _D)),
    "traffic_lines": _schema(("line", _S)),
    "players": _schema(*PLAYER_FIELDS),
    "player_changes": _schema(("lsn", _L), ("txn_id", _L), ("commit_ts", _TS), ("op", _S),
                              ("id", _L), ("base_version", _L), ("fields", _S)),
    "posts": _schema(
        ("post_id", _L), ("title", _S), ("body", _S), ("tags", T.ArrayType(_S)),
        ("min_tags", _L), ("lang", _S), ("source", _S),
        ("authors", T.ArrayType(_schema(("first", _S), ("last", _S)))),
        ("published", T.DateType()), ("views", _L), ("rating", _D)),
    "messages": _schema(
        ("msg_id", _S), ("topic", _S), ("queue_id", _I), ("queue_offset", _L),
        ("msg_key", _S), ("tag", _S), ("props", T.MapType(_S, _S)), ("body", _S),
        ("born_ts", _TS), ("store_ts", _TS), ("txn_id", _L), ("control", _S)),
    "deliveries": _schema(
        ("delivery_id", _L), ("consumer_group", _S), ("consumer", _S), ("msg_id", _S),
        ("topic", _S), ("queue_id", _I), ("queue_offset", _L), ("attempt", _I),
        ("delivered_ts", _TS), ("status", _S), ("acked_ts", _TS)),
    "offset_commits": _schema(("consumer_group", _S), ("topic", _S), ("queue_id", _I),
                              ("committed_offset", _L), ("commit_ts", _TS)),
    "service_calls": _schema(
        ("call_id", _L), ("ts", _TS), ("resource", _S), ("client_ip", _S),
        ("user_id", _L), ("duration_us", _L), ("status", _I), ("error", _S)),
    "kv_ops": _schema(("op_id", _L), ("ts", _TS), ("client", _S), ("cmd", _S),
                      ("key", _S), ("args", T.ArrayType(_S))),
    "bulk_requests": _schema(("request_id", _L), ("body", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """The same table read as a stream of files (file source, declared schema).

    A table is either one file ``name.parquet`` in ``base`` or a folder of that
    name; the file source watches a folder, so a single file is picked out of
    ``base`` by name.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_trigger))
    path = table_path(base, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
