import pytest
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from eventide.plans import clickstream, sensors


@pytest.mark.parametrize("job, sql", [
    (clickstream.purchase_funnel, clickstream.PURCHASE_FUNNEL_DUCKDB),
    (clickstream.recent_items, clickstream.RECENT_ITEMS_DUCKDB),
    (sensors.sensor_window_function, sensors.SENSOR_WINDOW_MEDIANS_DUCKDB)])
def test_jobs_equal_their_sql(spark, sf_dir, job, sql):
    got = rows_of_spark(job(spark, sf_dir))
    assert got
    assert_same_rows(got, rows_of_duck(duck(sf_dir), sql))
