"""Approximate summaries stay within their stated bounds."""

import math
from collections import defaultdict

import pytest

from obsrelay.plans import readings as reading_jobs
from obsrelay.session import prepare
from tests.conftest import data_dir


def distinct_rows(spark, tables):
    prepare(spark)
    rows = spark.read.parquet(f"{tables}/readings.parquet").dropDuplicates(["batch_id", "pos"]).collect()
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_near_rank_values(spark, folder):
    tables = data_dir(folder)
    series = defaultdict(list)
    for r in distinct_rows(spark, tables):
        series[(r.sensor_id, r.observed_property, r.unit)].append(r.value)
    for row in reading_jobs.approx_value_quantiles(spark, tables).collect():
        values = sorted(series[(row.sensor_id, row.observed_property, row.unit)])
        n = len(values)
        assert row.n == n
        for q, got in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_sensor_estimates_within_five_percent(spark):
    tables = data_dir("sf0.01")
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in distinct_rows(spark, tables):
        key = (r.thing_name if r.thing_name is not None else "Wastewater Treatment Demo", r.timestamp.date())
        exact[key].add(r.sensor_id)
        counts[key] += 1
    got = reading_jobs.approx_distinct_sensors_daily(spark, tables).collect()
    assert len(got) == len(exact)
    for row in got:
        key = (row.thing_name, row.day)
        assert row.n_readings == counts[key]
        assert abs(row.approx_sensors - len(exact[key])) <= 0.05 * len(exact[key])


def test_heavy_hitters_include_the_hot_sensor(spark):
    got = {r.sensor_id for r in reading_jobs.heavy_hitter_sensors(spark, data_dir("sf0.01")).collect()}
    assert "lift-station-pump-rpm-01" in got


def test_delivery_latency_matches_exact_counts(spark):
    import duckdb

    from obsrelay.plans import responses as response_jobs

    tables = data_dir("sf0.01")
    got = {r.hour: r for r in response_jobs.delivery_latency_hourly(spark, tables).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    sql = f"""
    WITH r AS (SELECT DISTINCT batch_id, pos, timestamp FROM read_parquet('{tables}/readings.parquet')),
    o AS (SELECT batch_id, pos, min(attempted_at) AS delivered_at FROM (SELECT DISTINCT * FROM read_parquet('{tables}/responses.parquet'))
          WHERE kind = 'observation' AND status_code IS NOT NULL AND status_code NOT BETWEEN 400 AND 599
          GROUP BY batch_id, pos),
    l AS (SELECT date_trunc('hour', timestamp) AS hour, (epoch_us(delivered_at) - epoch_us(timestamp)) / 1e6 AS s FROM r JOIN o USING (batch_id, pos))
    SELECT hour, count(*), avg(s), max(s), list(s ORDER BY s) FROM l GROUP BY hour
    """
    want = con.execute(sql).fetchall()
    assert len(got) == len(want)
    for hour, n, mean, high, values in want:
        row = got[hour.replace(tzinfo=None)]
        assert row.n_delivered == n
        assert abs(row.mean_latency - mean) < 1e-6 and abs(row.max_latency - high) < 1e-6
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - row.p50_latency) < 1e-9]
        assert ranks and min(abs(r - max(1, math.ceil(0.5 * n))) for r in ranks) <= 0.01 * n
