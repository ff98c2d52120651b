"""Cheap summaries for the whole history: distinct counts, quantiles, hot keys.

All are mergeable aggregates (HyperLogLog, Greenwald-Khanna summaries,
counts) that combine on the map side, so they scale with the data and a hot
sensor adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators.readings import distinct_readings, with_defaults
from obsrelay.session import materialize

# Binary logarithm of the sketch's buckets: a relative standard error of 0.8 %,
# and next to none for groups of up to some thousand sensors.
DISTINCT_LG_BUCKETS = 14
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sensors_daily(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Per asset and UTC day: exact reading count and estimated distinct sensors."""
    rows = with_defaults(
        distinct_readings(readings.select("batch_id", "pos", "sensor_id", "timestamp", "thing_name")), connector
    )
    return rows.groupBy("thing_name", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", DISTINCT_LG_BUCKETS)).alias("approx_sensors"),
    )


def approx_value_quantiles(readings: DataFrame) -> DataFrame:
    """Estimated 1st, 50th and 99th percentiles of every (sensor, property, unit) series."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "unit", "value"))
    quantiles = F.percentile_approx("value", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("sensor_id", "observed_property", "unit")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .select(
            "sensor_id",
            "observed_property",
            "unit",
            "n",
            F.col("q")[0].alias("p01"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p99"),
        )
    )


def heavy_hitter_sensors(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensors producing at least ``share`` of all readings.

    Counts per sensor are exact: a grouped count combines on the map side, so
    it is as cheap as a sketch and needs no error margin.  The per-sensor
    counts (one row per sensor) are checkpointed, and the total is summed
    from them, so the readings are read once.
    """
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id"))
    counts = materialize(rows.groupBy("sensor_id").agg(F.count("*").alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(share * total)).select(
        "sensor_id", "est_count", (F.col("est_count") / F.lit(float(max(total, 1)))).alias("share")
    )


# The exact answer the heavy-hitter report must contain, stated in DuckDB SQL for the tests.
HEAVY_HITTER_SENSORS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings),
c AS (SELECT sensor_id, count(*) AS est_count FROM r GROUP BY sensor_id)
SELECT sensor_id, est_count, est_count / (SELECT count(*) FROM r) AS share
FROM c WHERE est_count >= 0.01 * (SELECT count(*) FROM r)
"""
