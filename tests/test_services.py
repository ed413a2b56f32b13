import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from eventide.operators.quantiles import exact_percentiles
from eventide.plans import services as sv

ORACLES = [
    (sv.over_quota, sv.OVER_QUOTA_DUCKDB, 1),
    (sv.unhealthy_windows, sv.UNHEALTHY_WINDOWS_DUCKDB, 2),
    (sv.slow_requests, sv.SLOW_REQUESTS_DUCKDB, 1),
    (sv.latency_percentiles, sv.LATENCY_PERCENTILES_DUCKDB, 1),
    (sv.latency_percentile_ranks, sv.LATENCY_PERCENTILE_RANKS_DUCKDB, 2),
    (sv.latency_mad, sv.LATENCY_MAD_DUCKDB, 1),
]


@pytest.mark.parametrize("fn,sql,key_len", ORACLES, ids=[f.__name__ for f, _, _ in ORACLES])
def test_service_job_matches_reference_sql(spark, sf_dir, fn, sql, key_len):
    assert_same_rows(rows_of_spark(fn(spark, sf_dir)), rows_of_duck(duck(sf_dir), sql),
                     key_len=key_len)


def test_exact_percentiles_with_ties(spark):
    import numpy as np
    vals = [1, 1, 1, 2, 5, 5, 9, 100, 100, 3000] * 7 + [42]
    df = spark.createDataFrame([("k", v) for v in vals], "k string, v long")
    ps = [0.0, 0.01, 0.33, 0.5, 0.99, 1.0]
    got = exact_percentiles(df, ["k"], F.col("v"), ps).first()
    for i, p in enumerate(ps):
        assert abs(got[f"p_{i}"] - np.percentile(vals, p * 100)) < 1e-9


def test_distinct_clients_within_bound(spark, sf_dir):
    exact = dict(((r[0], (r[1], r[2])) for r in rows_of_duck(duck(sf_dir), """
        SELECT resource, count(DISTINCT client_ip), count(DISTINCT user_id) FROM service_calls
        GROUP BY 1""")))
    for r in sv.distinct_clients(spark, sf_dir).collect():
        for est, n in ((r.clients, exact[r.resource][0]), (r.users, exact[r.resource][1])):
            assert abs(est - n) <= (2 if n < 100 else 0.025 * n)
