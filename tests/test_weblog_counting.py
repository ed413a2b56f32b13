import os

import pyarrow.parquet as pq
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import counting, weblog
from eventide.sources.tables import SCHEMAS


def test_parse_access_log_partitions_input(spark, sf_dir):
    parsed, bad = weblog.parse_access_log_tables(spark, sf_dir)
    total = spark.read.parquet(f"{sf_dir}/access_lines.parquet").count()
    assert parsed.count() + bad.count() == total
    assert bad.where("line = ''").count() >= 1
    assert parsed.where("method IS NULL OR ts IS NULL").count() == 0


def test_parse_rejects_month_13_and_shifted_fields(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [(1, "10.0.0.1 - - 02/03/2026:00:00:16 +0000 GET /a"),
         (2, "10.0.0.1 - - 02/13/2026:00:00:16 +0000 GET /a"),
         (3, "10.0.0.1  - - 02/03/2026:00:00:16 +0000 GET /a"),
         (4, ""), (5, "10.0.0.1 - - 02/03/2026:00:00:16 +0000 GET")],
        "line_no long, line string")
    parsed, bad = weblog.parse_access_lines(lines)
    assert [r.line_no for r in parsed.collect()] == [1]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5]


def test_hot_pages_match_brute_force(spark, sf_dir):
    got = rows_of_spark(weblog.hot_pages(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), weblog.HOT_PAGES_DUCKDB)
    assert_same_rows(got, want, key_len=2)


def test_late_requests_and_counted_requests_partition_gets(spark, sf_dir):
    late = weblog.late_page_requests(spark, sf_dir)
    parsed = weblog.parse_access_log(spark, sf_dir)
    assert late.count() > 0
    assert late.join(parsed, "line_no", "left_anti").count() == 0
    want = rows_of_duck(duck(sf_dir), weblog.LATE_PAGE_REQUESTS_DUCKDB)
    assert_same_rows(rows_of_spark(late), want, key_len=1)


def test_blocked_watermark_equals_single_block(spark):
    from pyspark.sql import functions as F

    from eventide.operators.ordering import watermark_before
    df = spark.range(0, 500).select(F.col("id").alias("line_no"),
                                    ((F.col("id") * 7919) % 1000).alias("t"))
    a = watermark_before(df, "line_no", F.col("t"), 60, block_width=17)
    b = watermark_before(df, "line_no", F.col("t"), 60, block_width=1 << 20)
    assert sorted(a.collect()) == sorted(b.collect())


def test_bloom_screen_has_no_false_negatives(spark, sf_dir):
    got = weblog.url_bloom_screen(spark, sf_dir)
    con = duck(sf_dir)
    truth = con.execute(weblog.PARSED_WITH_WATERMARK_DUCKDB + """
        , d AS (SELECT DISTINCT to_timestamp(t)::DATE AS day, url FROM v)
        SELECT day, url, EXISTS (SELECT 1 FROM d d2 WHERE d2.url = d.url AND d2.day < d.day)
        FROM d""").fetchall()
    seen = {(r[0], r[1]): r[2] for r in truth}
    rows = got.collect()
    assert len(rows) == len(seen)
    fp = new = 0
    for r in rows:
        if seen[(r.day, r.url)]:
            assert r.maybe_seen
        else:
            new += 1
            fp += r.maybe_seen
    assert fp <= 0.015 * new + 1


def test_ip_range_buckets(spark, sf_dir):
    got = {r.range_key: r for r in weblog.ip_range_buckets(spark, sf_dir).collect()}
    assert set(got) == {k for k, _, _ in weblog.IP_RANGES}
    assert got["*-10.50.0.0"].from_ip is None and got["192.168.0.0-*"].to_ip is None
    parsed = weblog.parse_access_log(spark, sf_dir).collect()

    def num(ip):
        parts = ip.split(".")
        if len(parts) != 4 or not all(p.isdigit() and int(p) <= 255 for p in parts):
            return None
        return sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0)))
    for key, lo, hi in weblog.IP_RANGES:
        lo_n, hi_n = num(lo) if lo else None, num(hi) if hi else None
        want = sum(1 for r in parsed if num(r.ip) is not None
                   and (lo_n is None or num(r.ip) >= lo_n) and (hi_n is None or num(r.ip) < hi_n))
        assert got[key].doc_count == want


def test_traffic_totals_match_reference_sql(spark, sf_dir, tmp_path):
    got = counting.traffic_totals(spark, sf_dir)
    want = rows_of_duck(duck(sf_dir), counting.TRAFFIC_TOTALS_DUCKDB)
    assert_same_rows(rows_of_spark(got), want, key_len=1)
    counting.write_traffic_totals(got, str(tmp_path / "out"))
    text = spark.read.text(str(tmp_path / "out")).collect()
    assert len(text) == len(want) and all(len(r.value.split("\t")) == 4 for r in text)


def test_word_count_matches_reference_sql(spark, sf_dir):
    got = rows_of_spark(counting.word_count(spark, sf_dir))
    want = rows_of_duck(duck(sf_dir), counting.WORD_COUNT_DUCKDB)
    assert_same_rows(got, want, key_len=1)


def test_stream_word_count_survives_restart(spark, sf_dir, tmp_path):
    table = pq.read_table(f"{sf_dir}/posts.parquet")
    src = tmp_path / "src"
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), src / "part-0.parquet")
    root = str(tmp_path / "job")

    def stream():
        return spark.readStream.schema(SCHEMAS["posts"]).parquet(str(src))
    counting.stream_word_count_into(spark, stream(), root)
    pq.write_table(table.slice(half), src / "part-1.parquet")
    resumed = counting.stream_word_count_into(spark, stream(), root)
    assert_same_rows(rows_of_spark(resumed), rows_of_spark(counting.word_count(spark, sf_dir)),
                     key_len=1)


def test_results_do_not_depend_on_session_time_zone(spark, sf_dir):
    from eventide.plans import players
    zone = spark.conf.get("spark.sql.session.timeZone")
    jobs = [weblog.parse_access_log, weblog.url_bloom_screen, players.player_birth_ranges]
    try:
        base = [sorted(str(tuple(r)) for r in job(spark, sf_dir).collect()) for job in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [sorted(str(tuple(r)) for r in job(spark, sf_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert base == other
