"""Timing and reliability of each sensor's series.

Built on :mod:`obsrelay.operators.sequences`, so a dominant sensor is split
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.operators.checks import gap_thresholds
from obsrelay.operators.readings import distinct_readings
from obsrelay.operators.registry import lookup_join
from obsrelay.operators.sequences import previous_values, running_count, running_max_before


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def reading_gaps(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Silences longer than the allowed reporting interval in each (sensor, property) series."""
    instants = readings.select("sensor_id", "observed_property", "timestamp").distinct()
    thresholds = gap_thresholds(rules)
    series = lookup_join(instants, thresholds, "observed_property", "inner")
    ordered = previous_values(series, ["sensor_id", "observed_property"], ["timestamp"], ["timestamp"])
    gaps = ordered.select(
        "sensor_id",
        "observed_property",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        _seconds_between("timestamp", "prev_timestamp").alias("gap_seconds"),
        "threshold_seconds",
    )
    return gaps.filter(F.col("gap_seconds") > F.col("threshold_seconds"))


def sensor_activity_sessions(readings: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Activity sessions per sensor, split where a silence exceeds ``gap_seconds``."""
    instants = readings.select("sensor_id", "timestamp").distinct()
    ordered = previous_values(instants, ["sensor_id"], ["timestamp"], ["timestamp"])
    starts = F.col("prev_timestamp").isNull() | (_seconds_between("timestamp", "prev_timestamp") > gap_seconds)
    numbered = running_count(
        ordered.select("sensor_id", "timestamp", starts.alias("_start")),
        ["sensor_id"],
        ["timestamp"],
        F.col("_start"),
        "session_no",
    )
    return (
        numbered.groupBy("sensor_id", "session_no")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("n_instants"),
        )
        .select(
            "sensor_id",
            "session_start",
            "session_end",
            "n_instants",
            _seconds_between("session_end", "session_start").alias("duration_seconds"),
        )
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Readings that arrived after a newer measurement of the same sensor had landed."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "timestamp"))
    with_max = running_max_before(rows, ["sensor_id"], ["batch_id", "pos"], "timestamp")
    return with_max.filter(F.col("max_before") > F.col("timestamp")).select(
        "batch_id",
        "pos",
        "sensor_id",
        "timestamp",
        F.col("max_before").alias("newest_before"),
        _seconds_between("max_before", "timestamp").alias("lateness_seconds"),
    )


def sensor_metadata_changes(readings: DataFrame) -> DataFrame:
    """Each sensor's runs of equal (name, unit) in arrival order, numbered as versions."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "sensor_name", "unit"))
    ordered = previous_values(rows, ["sensor_id"], ["batch_id", "pos"], ["sensor_name", "unit", "batch_id"])
    changed = (
        F.col("prev_batch_id").isNull()
        | ~F.col("sensor_name").eqNullSafe(F.col("prev_sensor_name"))
        | ~F.col("unit").eqNullSafe(F.col("prev_unit"))
    )
    numbered = running_count(
        ordered.select("batch_id", "pos", "sensor_id", "sensor_name", "unit", changed.alias("_new")),
        ["sensor_id"],
        ["batch_id", "pos"],
        F.col("_new"),
        "version_no",
    )
    return (
        numbered.groupBy("sensor_id", "version_no")
        .agg(
            F.min(F.struct("batch_id", "pos", "sensor_name", "unit")).alias("_first"),
            F.count("*").alias("n_readings"),
        )
        .select(
            "sensor_id",
            F.col("version_no").cast("int").alias("version_no"),
            F.col("_first.sensor_name").alias("sensor_name"),
            F.col("_first.unit").alias("unit"),
            F.col("_first.batch_id").alias("from_batch_id"),
            F.col("_first.pos").alias("from_pos"),
            "n_readings",
        )
    )


# The timing jobs' results stated in DuckDB SQL, for the tests.
LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, timestamp FROM readings),
w AS (SELECT *, max(timestamp) OVER (PARTITION BY sensor_id ORDER BY batch_id, pos
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM r)
SELECT batch_id, pos, sensor_id, timestamp, newest_before,
       (epoch_us(newest_before) - epoch_us(timestamp)) / 1e6 AS lateness_seconds
FROM w WHERE newest_before > timestamp
"""

READING_GAPS_SQL = """
WITH t AS (SELECT observed_property, min(max_gap_seconds) AS threshold_seconds FROM sensor_rules
           WHERE max_gap_seconds IS NOT NULL GROUP BY observed_property),
i AS (SELECT DISTINCT sensor_id, observed_property, timestamp FROM readings),
w AS (SELECT i.*, t.threshold_seconds,
             lag(timestamp) OVER (PARTITION BY sensor_id, i.observed_property ORDER BY timestamp) AS gap_start
      FROM i JOIN t USING (observed_property))
SELECT sensor_id, observed_property, gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(gap_start)) / 1e6 AS gap_seconds, threshold_seconds
FROM w WHERE (epoch_us(timestamp) - epoch_us(gap_start)) / 1e6 > threshold_seconds
"""

SENSOR_ACTIVITY_SESSIONS_SQL = """
WITH i AS (SELECT DISTINCT sensor_id, timestamp FROM readings),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS prev FROM i),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR (epoch_us(timestamp) - epoch_us(prev)) / 1e6 > 900 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY sensor_id ORDER BY timestamp) AS session_no FROM l)
SELECT sensor_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS n_instants,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_seconds
FROM n GROUP BY sensor_id, session_no
"""

SENSOR_METADATA_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, sensor_name, unit FROM readings),
l AS (SELECT *, lag(sensor_name) OVER w AS prev_name, lag(unit) OVER w AS prev_unit,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY batch_id, pos)),
n AS (SELECT *, sum(CASE WHEN rn = 1 OR sensor_name IS DISTINCT FROM prev_name OR unit IS DISTINCT FROM prev_unit
                         THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY batch_id, pos) AS version_no
      FROM l)
SELECT sensor_id, version_no::INTEGER AS version_no,
       arg_min(sensor_name, batch_id::HUGEINT * 4294967296 + pos) AS sensor_name,
       arg_min(unit, batch_id::HUGEINT * 4294967296 + pos) AS unit,
       min(batch_id) AS from_batch_id,
       arg_min(pos, batch_id::HUGEINT * 4294967296 + pos) AS from_pos,
       count(*) AS n_readings
FROM n GROUP BY sensor_id, version_no
"""
