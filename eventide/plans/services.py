"""Request-log monitoring over ``service_calls``: rate limits, breakers, slow log, latency.

Service guards (rate limiters, circuit breakers, the slow log) are restated
as reports over the request log, so the same rules can be audited after the
fact over any period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.quantiles import exact_percentiles
from eventide.sources.tables import read_table


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_calls")


def over_quota(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Calls beyond the twentieth per client in a one-second window."""
    second = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 1000000))
    w = Window.partitionBy("client_ip", "window_start").orderBy("ts", "call_id")
    return (_calls(spark, data_dir).withColumn("window_start", second)
            .withColumn("n", F.row_number().over(w).cast("long"))
            .where(F.col("n") > limit).select("call_id", "client_ip", "window_start", "n"))


OVER_QUOTA_DUCKDB = """
WITH c AS (SELECT call_id, client_ip, to_timestamp(floor(epoch_us(ts) / 1000000)) AS window_start,
                  row_number() OVER (PARTITION BY client_ip, floor(epoch_us(ts) / 1000000)
                                     ORDER BY ts, call_id) AS n FROM service_calls)
SELECT * FROM c WHERE n > 20
"""


def unhealthy_windows(spark: SparkSession, data_dir: str, size_s: int = 600,
                      min_calls: int = 5, slow_us: int = 200000, ratio: float = 0.5,
                      max_errors: int = 10) -> DataFrame:
    """Ten-minute windows per resource whose slow ratio, error ratio or error count trips a breaker."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / size_s) * size_s)
    per = _calls(spark, data_dir).groupBy("resource", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("duration_us") > slow_us).alias("_slow"),
        F.count_if(F.col("status") >= 500).alias("errors"))
    per = per.withColumns({"slow_ratio": F.col("_slow") / F.col("calls"),
                           "error_ratio": F.col("errors") / F.col("calls")})
    reasons = F.filter(F.array(
        F.when(F.col("error_ratio") > ratio, F.lit("error_ratio")),
        F.when(F.col("errors") > max_errors, F.lit("error_count")),
        F.when(F.col("slow_ratio") > ratio, F.lit("slow_ratio"))), lambda x: x.isNotNull())
    return (per.withColumn("reasons", F.array_sort(reasons))
            .where((F.col("calls") >= min_calls) & (F.size("reasons") > 0))
            .select("resource", "window_start", "calls", "slow_ratio", "error_ratio", "errors",
                    "reasons"))


UNHEALTHY_WINDOWS_DUCKDB = """
WITH w AS (SELECT resource, to_timestamp(floor(epoch(ts) / 600) * 600) AS window_start,
                  count(*) AS calls, count(*) FILTER (WHERE duration_us > 200000) AS slow,
                  count(*) FILTER (WHERE status >= 500) AS errors FROM service_calls GROUP BY ALL)
SELECT resource, window_start, calls, slow / calls AS slow_ratio, errors / calls AS error_ratio,
       errors, list_sort(list_filter([CASE WHEN errors / calls > 0.5 THEN 'error_ratio' END,
                               CASE WHEN errors > 10 THEN 'error_count' END,
                               CASE WHEN slow / calls > 0.5 THEN 'slow_ratio' END],
                              lambda x: x IS NOT NULL))
FROM w WHERE calls >= 5 AND (slow / calls > 0.5 OR errors / calls > 0.5 OR errors > 10)
"""


def slow_requests(spark: SparkSession, data_dir: str, threshold_us: int = 10000,
                  n: int = 128) -> DataFrame:
    """The slow log: the latest 128 calls slower than ten milliseconds."""
    order = [F.col("ts").desc(), F.col("call_id").desc()]
    top = (_calls(spark, data_dir).where(F.col("duration_us") > threshold_us)
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "call_id", "ts", "resource", "client_ip", "duration_us")


SLOW_REQUESTS_DUCKDB = """
SELECT row_number() OVER (ORDER BY ts DESC, call_id DESC) AS rank, call_id, ts, resource, client_ip,
       duration_us FROM service_calls WHERE duration_us > 10000
ORDER BY ts DESC, call_id DESC LIMIT 128
"""

PERCENTS = [1, 5, 25, 50, 75, 95, 99]


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact call-duration percentiles per resource at 1, 5, 25, 50, 75, 95 and 99 percent."""
    q = exact_percentiles(_calls(spark, data_dir), ["resource"], F.col("duration_us"),
                          [p / 100 for p in PERCENTS])
    return q.select("resource", *[F.col(f"p_{i}").alias(f"p{p}") for i, p in enumerate(PERCENTS)])


LATENCY_PERCENTILES_DUCKDB = "SELECT resource, " + ", ".join(
    f"quantile_cont(duration_us, {p / 100}) AS p{p}" for p in PERCENTS) + (
    " FROM service_calls GROUP BY resource")


def latency_percentile_ranks(spark: SparkSession, data_dir: str,
                             thresholds: tuple[int, ...] = (10000, 100000)) -> DataFrame:
    """Percent of calls per resource at or below each duration threshold (exact)."""
    per = _calls(spark, data_dir).groupBy("resource").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("duration_us") <= v).alias(f"_c{i}") for i, v in enumerate(thresholds)])
    rows = F.array(*[F.struct(F.lit(v).cast("long").alias("threshold"),
                              (100.0 * F.col(f"_c{i}") / F.col("_n")).alias("percent"))
                     for i, v in enumerate(thresholds)])
    return per.select("resource", F.inline(rows))


LATENCY_PERCENTILE_RANKS_DUCKDB = """
SELECT resource, 10000 AS threshold, 100.0 * count(*) FILTER (WHERE duration_us <= 10000) / count(*)
FROM service_calls GROUP BY 1
UNION ALL
SELECT resource, 100000, 100.0 * count(*) FILTER (WHERE duration_us <= 100000) / count(*)
FROM service_calls GROUP BY 1
"""


def latency_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median duration and median absolute deviation per resource (both exact)."""
    calls = _calls(spark, data_dir)
    med = exact_percentiles(calls, ["resource"], F.col("duration_us"), [0.5]).withColumnRenamed(
        "p_0", "median_us")
    dev = calls.join(med, "resource").select(
        "resource", F.abs(F.col("duration_us") - F.col("median_us")).alias("_dev"))
    mad = exact_percentiles(dev, ["resource"], F.col("_dev"), [0.5]).withColumnRenamed(
        "p_0", "mad_us")
    return med.join(mad, "resource")


LATENCY_MAD_DUCKDB = """
WITH m AS (SELECT resource, median(duration_us::DOUBLE) AS med FROM service_calls GROUP BY 1)
SELECT resource, any_value(med), median(abs(duration_us - med))
FROM service_calls JOIN m USING (resource) GROUP BY 1
"""


def distinct_clients(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct client addresses and users per resource (HLL sketches)."""
    return _calls(spark, data_dir).groupBy("resource").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", lg_k)).alias("clients"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"))
