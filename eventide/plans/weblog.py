"""Web-server log jobs over ``access_lines``: parsing, hot pages, late requests, URL screening.

Lines arrive in ``line_no`` order. The watermark before a line is the largest
event time among earlier-arriving parsed lines minus the allowed disorder,
exactly what a streaming job holds when the line arrives; rows judged late
against it are routed to side tables instead of being lost.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.net import ipv4_to_long
from eventide.functions.time import utc_day
from eventide.operators.buckets import range_buckets
from eventide.operators.ordering import number_rows, watermark_before, with_balanced_blocks
from eventide.operators.windows import sliding_pane_counts, top_n_per_group
from eventide.sources.tables import read_table
from eventide.sources.text import parse_access_lines


def parse_access_log_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed requests and the quarantine of lines that did not parse."""
    return parse_access_lines(read_table(spark, data_dir, "access_lines"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines to typed requests (line_no, ip, user_id, ts, method, url)."""
    return parse_access_log_tables(spark, data_dir)[0]


def quarantined_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not valid requests, with their line numbers."""
    return parse_access_log_tables(spark, data_dir)[1]


def judge_lateness(requests: DataFrame, size_s: int, slide_s: int, delay_s: int,
                   lateness_s: int) -> DataFrame:
    """Add ``wm`` and ``skip``: how many of the row's earliest windows it missed.

    A row counts in a window while the watermark before it is below the
    window end plus the allowed lateness. Windows of a row end at
    ``(pane + i) * slide`` for i in 1..size/slide, so the missed ones are the
    first ``skip``; a row with ``skip == size/slide`` is too late for all.
    """
    ts_s = F.unix_seconds("ts")
    with_wm = watermark_before(requests, "line_no", ts_s, delay_s)
    per = size_s // slide_s
    pane = F.floor(ts_s / F.lit(slide_s))
    missed = F.floor((F.col("wm") - F.lit(lateness_s)) / F.lit(slide_s)) - pane
    skip = F.when(F.col("wm").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(missed, F.lit(0)), F.lit(per)))
    return with_wm.withColumn("skip", skip.cast("int"))


def _judged_gets(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_access_log(spark, data_dir)
    judged = judge_lateness(parsed, 600, 5, 60, 60)
    return judged.where(F.col("method") == F.lit("GET"))


def rank_pages(gets: DataFrame, size_s: int = 600, slide_s: int = 5, n: int = 3) -> DataFrame:
    """Top ``n`` URLs per sliding window, counting each row only in windows it was on time for.

    Each request is copied into up to size/slide windows, so the URL text
    (often hundreds of characters) is first replaced by a dense id that keeps
    byte order; counting and ranking run on 64-bit ids, and only the kept
    rows get their URL back.
    """
    parts = int(gets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = order_preserving_ids(gets, "url", parts)
    coded = gets.join(ids, "url").drop("url")
    counts = sliding_pane_counts(coded, ["url_id"], F.unix_seconds("ts"), size_s, slide_s,
                                 first_window=F.col("skip"))
    ranked = top_n_per_group(counts, ["window_end"], [F.col("cnt").desc(), F.col("url_id").asc()],
                             n)
    return ranked.join(ids, "url_id").select(
        (F.col("window_end") * 1000).alias("window_end"), "url", "cnt",
        F.col("rank").cast("int").alias("rank"))


def order_preserving_ids(df: DataFrame, col: str, parts: int) -> DataFrame:
    """Dense ids 1..n for the distinct values of ``col``, increasing in byte order.

    The distinct values are range-partitioned (and materialised once), so
    partition numbers increase with the values and serve as the blocks of a
    blocked row numbering.
    """
    blocked = with_balanced_blocks(df.select(col).distinct(), [], [col], parts)
    numbered = number_rows(blocked, [], [col], F.col("_rblk"), f"{col}_id")
    return numbered.select(col, f"{col}_id")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most requested URLs per 10 min window sliding by 5 s, with late-data handling."""
    return rank_pages(_judged_gets(spark, data_dir))


# Reference query: parse with DuckDB functions, watermark by a running max over line_no.
PARSED_WITH_WATERMARK_DUCKDB = r"""
WITH p AS (
  SELECT line_no, string_split(line, ' ') AS a FROM access_lines),
q AS (SELECT line_no, a[1] AS ip, a[2] AS user_id, a[6] AS method, a[7] AS url,
             epoch(try_strptime(a[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT AS t
      FROM p WHERE len(a) >= 7),
v AS (SELECT * FROM q WHERE t IS NOT NULL),
w AS (SELECT *, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 60 AS wm FROM v)
"""

HOT_PAGES_DUCKDB = PARSED_WITH_WATERMARK_DUCKDB + r""",
g AS (SELECT * FROM w WHERE method = 'GET'),
x AS (SELECT url, (t // 5 + i) * 5 AS wend, wm FROM g, range(1, 121) r(i)),
c AS (SELECT wend * 1000 AS window_end, url, count(*) AS cnt FROM x
      WHERE wm IS NULL OR wm < wend + 60 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank FROM c)
SELECT window_end, url, cnt, rank FROM r WHERE rank <= 3
"""

LATE_PAGE_REQUESTS_DUCKDB = PARSED_WITH_WATERMARK_DUCKDB + r"""
SELECT line_no, ip, user_id, to_timestamp(t) AS ts, method, url FROM w
WHERE method = 'GET' AND wm >= (t // 5) * 5 + 600 + 60
"""


def late_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests that arrived too late for every window holding them."""
    return (_judged_gets(spark, data_dir).where(F.col("skip") >= 120)
            .select("line_no", "ip", "user_id", "ts", "method", "url"))


def bloom_screen(requests: DataFrame, day: Column, key: str, error_rate: float = 0.01,
                 expected_items: int | None = None) -> DataFrame:
    """Mark each (day, key) as maybe seen on an earlier day, by a cumulative Bloom filter.

    The filter has ``m`` bits and ``k`` seeded hash positions per key, sized for
    ``expected_items`` distinct keys (estimated from the data when not given).
    Bit ``b`` is set from the first day any key hashing to it appeared, so the
    filter consulted on day D holds exactly the keys of days before D. A key
    seen earlier always tests positive (no false negatives); a new key tests
    positive only when all its bits were set by other keys.
    """
    pairs = requests.select(day.alias("day"), F.col(key).alias("_key")).distinct()
    n = expected_items or max(1, pairs.agg(F.approx_count_distinct("_key")).first()[0] or 1)
    m = max(64, int(math.ceil(-n * math.log(error_rate) / (math.log(2) ** 2))))
    k = max(1, int(round(m / n * math.log(2))))
    # Double hashing: position i is h1 + i * h2 modulo m (reduced first, so no overflow).
    h1 = F.pmod(F.xxhash64("_key"), F.lit(m))
    h2 = F.pmod(F.xxhash64(F.lit("second-hash-seed"), "_key"), F.lit(m))
    positions = pairs.select(
        "day", "_key",
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.lit(k - 1)),
            lambda i: F.pmod(h1 + i.cast("long") * h2, F.lit(m)))))
        .alias("bit"))
    bit_since = positions.groupBy("bit").agg(F.min("day").alias("since"))
    return (positions.join(bit_since, "bit")
            .groupBy("day", "_key").agg(F.bool_and(F.col("since") < F.col("day")).alias(
                "maybe_seen"))
            .withColumnRenamed("_key", key))


def url_bloom_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and URL: surely new, or maybe requested on an earlier day."""
    parsed = parse_access_log(spark, data_dir)
    screened = bloom_screen(parsed, utc_day(F.col("ts")), "url")
    return screened.select("day", "url", "maybe_seen")


IP_RANGES = [
    ("*-10.50.0.0", None, "10.50.0.0"),
    ("10.50.0.0-192.168.0.0", "10.50.0.0", "192.168.0.0"),
    ("192.168.0.0-*", "192.168.0.0", None),
    ("10.0.0.0-10.1.0.0", "10.0.0.0", "10.1.0.0"),
]


def _ip_number(text: str | None) -> int | None:
    if text is None:
        return None
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def ip_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client address range, open ends allowed, empty ranges kept."""
    parsed = parse_access_log(spark, data_dir)
    ranges = [(key, _ip_number(lo), _ip_number(hi)) for key, lo, hi in IP_RANGES]
    counted = range_buckets(parsed, ipv4_to_long(F.col("ip")), ranges)
    bounds = {key: (lo, hi) for key, lo, hi in IP_RANGES}
    from_ip = F.create_map(*[x for key in bounds for x in (F.lit(key), F.lit(bounds[key][0]))])
    to_ip = F.create_map(*[x for key in bounds for x in (F.lit(key), F.lit(bounds[key][1]))])
    return counted.select("range_key", from_ip[F.col("range_key")].cast("string").alias("from_ip"),
                          to_ip[F.col("range_key")].cast("string").alias("to_ip"),
                          F.col("doc_count").cast("long"))
