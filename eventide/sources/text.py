"""Readers for raw text inputs: log lines, ragged TSV and delimited records.

Each parser returns the parsed rows and a quarantine of the rows it could not
read, so bad input is kept for inspection rather than failing the job or
silently disappearing. Parsed plus quarantined always equals the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.strings import java_split, plain_long

ACCESS_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   quarantine: bool = True) -> DataFrame:
    """Headerless delimited text to typed rows.

    With ``quarantine`` a malformed line keeps its text in ``_corrupt_record``
    instead of failing the job.
    """
    reader = spark.read.option("sep", sep).option("header", "false")
    if quarantine:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord",
                                                             "_corrupt_record")
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.schema(schema).csv(path)


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split web-server log lines into typed requests and a quarantine.

    Pieces are cut at every single space (empty pieces kept): ip = 0, user = 1,
    time = 3 in ``dd/MM/yyyy:HH:mm:ss`` UTC, method = 5, url = 6. A line needs 7
    pieces and a valid time. Returns ``(parsed, quarantine)``.
    """
    pieces = F.split(F.col(line_col), " ", -1)
    # The log time carries no zone of its own; an explicit +0000 makes it UTC
    # whatever the session time zone is.
    ts = F.try_to_timestamp(F.concat(F.get(pieces, 3), F.lit("+0000")),
                            F.lit(ACCESS_TIME_PATTERN + "Z"))
    tagged = lines.withColumn("_p", pieces).withColumn(
        "_ts", F.when(F.size("_p") >= 7, ts))
    parsed = tagged.where(F.col("_ts").isNotNull()).select(
        *[c for c in lines.columns if c != line_col],
        F.get("_p", 0).alias("ip"), F.get("_p", 1).alias("user_id"),
        F.col("_ts").alias("ts"), F.get("_p", 5).alias("method"),
        F.get("_p", 6).alias("url"))
    quarantine = tagged.where(F.col("_ts").isNull()).drop("_p", "_ts")
    return parsed, quarantine


def parse_traffic_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Ragged tab-separated phone traffic to ``(phone, up, down)`` and a quarantine.

    Fields are split as Java splits (trailing empty pieces dropped); phone is
    field 1, up and down are the third and second fields from the end, each a
    plain decimal integer. Returns ``(parsed, quarantine)``.
    """
    pieces = java_split(F.col(line_col), "\t")
    n = F.size("_p")
    up = plain_long(F.get("_p", n - 3))
    down = plain_long(F.get("_p", n - 2))
    tagged = (lines.withColumn("_p", pieces)
              .withColumn("_ok", (n >= 3) & up.isNotNull() & down.isNotNull())
              .withColumn("_up", up).withColumn("_down", down))
    parsed = tagged.where("_ok").select(
        F.get("_p", 1).alias("phone"), F.col("_up").alias("up"), F.col("_down").alias("down"))
    quarantine = tagged.where(~F.col("_ok")).select(line_col)
    return parsed, quarantine
