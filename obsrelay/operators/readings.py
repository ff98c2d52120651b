"""Typed readings: one row per landed (batch_id, pos).

The readings table may hold a landed row twice (identical copies).  Every
job that counts or lists readings first keeps one row per (batch_id, pos).
That dedup shuffles on (batch_id, pos), a key with no hot values, so a sensor
holding a large share of the rows does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.config import Connector

READING_COLUMNS = (
    "batch_id",
    "pos",
    "sensor_id",
    "sensor_name",
    "observed_property",
    "unit",
    "value",
    "timestamp",
    "tz",
    "quality",
    "thing_name",
)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (batch_id, pos).

    A row landed twice is an identical copy, so removing exact duplicates of
    the selected columns leaves one row per (batch_id, pos).  ``distinct``
    groups on whole rows with a hash aggregate; keeping one row per key with
    ``dropDuplicates`` would carry the other columns in ``first()``
    aggregates, which fall back to sorting.
    """
    return readings.distinct()


def distinct_by_arrival(readings: DataFrame) -> DataFrame:
    """:func:`distinct_readings`, sorted by (batch_id, pos) within partitions.

    For rows that are written in that order: copies are found next to each
    other, so a task holds each row once, in a sort that can spill.  Hash
    aggregates would hold it once more on each side of the shuffle.
    """
    # Copies may differ in the sign of a zero; like a group, the row that stays has none.
    rows = readings.withColumn("value", F.col("value") + F.lit(0.0)).repartition("batch_id", "pos")
    others = [name for name in rows.columns if name not in ("batch_id", "pos")]
    copies = Window.partitionBy("batch_id", "pos", *others).orderBy("batch_id")
    return rows.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")


def arrival(prefix: str = "") -> Column:
    """The arrival order of a reading: (batch_id, pos)."""
    return F.struct(F.col(prefix + "batch_id").alias("batch_id"), F.col(prefix + "pos").alias("pos"))


def last_reading_per(readings: DataFrame, key: str, *columns: str) -> DataFrame:
    """Per key, the named columns of its last reading by (batch_id, pos).

    ``max`` over a struct led by the arrival order is an ordinary aggregate,
    so it combines on the map side and a hot key costs one partial row per
    task.
    """
    picked = F.max(F.struct("batch_id", "pos", *columns)).alias("_last")
    return readings.groupBy(key).agg(picked).select(
        key, *[F.col("_last")[c].alias(c) for c in columns]
    )


def first_reading_per(readings: DataFrame, key: str, *columns: str) -> DataFrame:
    picked = F.min(F.struct("batch_id", "pos", *columns)).alias("_first")
    return readings.groupBy(key).agg(picked).select(
        key,
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.pos").alias("first_pos"),
        *[F.col("_first")[c].alias(c) for c in columns],
    )


def with_defaults(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Fill a null quality or asset name with the connector's defaults (where present)."""
    defaults = {"quality": connector.default_quality, "thing_name": connector.default_thing_name}
    for name, value in defaults.items():
        if name in readings.columns:
            readings = readings.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return readings


def dedupe_readings(readings: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """One reading per (sensor_id, observed_property, timestamp): the earliest landed.

    Repeated submissions of one measurement are delivered once.  The key
    includes the instant, so even a hot sensor spreads over many groups.
    ``columns`` names the columns to return, batch_id and pos among them.
    """
    cols = [c for c in columns if c not in ("sensor_id", "observed_property", "timestamp")]
    rest = [c for c in cols if c not in ("batch_id", "pos")]
    first = (
        readings.groupBy("sensor_id", "observed_property", "timestamp")
        .agg(F.min(F.struct("batch_id", "pos", *rest)).alias("_first"))
    )
    return first.select(*[
        F.col(f"_first.{c}").alias(c) if c in cols else F.col(c) for c in columns
    ])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Measurements submitted more than once for one instant, and whether copies disagree."""
    return (
        distinct_readings(readings)
        .groupBy("sensor_id", "observed_property", "timestamp")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("value").alias("distinct_values"),
            F.min(F.struct("batch_id", "pos")).alias("_first"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "sensor_id",
            "observed_property",
            "timestamp",
            "copies",
            "distinct_values",
            F.col("_first.batch_id").alias("first_batch_id"),
            F.col("_first.pos").alias("first_pos"),
        )
    )


# The reading jobs' results stated in DuckDB SQL, for the tests.
APPLY_DEFAULTS_SQL = """
SELECT DISTINCT batch_id, pos, sensor_id, sensor_name, observed_property, unit, value, timestamp, tz,
       coalesce(quality, 'good') AS quality, coalesce(thing_name, 'Wastewater Treatment Demo') AS thing_name
FROM readings
"""

DEDUPE_READINGS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM readings)
QUALIFY row_number() OVER (PARTITION BY sensor_id, observed_property, timestamp ORDER BY batch_id, pos) = 1
"""

DUPLICATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings)
SELECT sensor_id, observed_property, timestamp, count(*) AS copies, count(DISTINCT value) AS distinct_values,
       arg_min(batch_id, batch_id::HUGEINT * 4294967296 + pos) AS first_batch_id,
       arg_min(pos, batch_id::HUGEINT * 4294967296 + pos) AS first_pos
FROM r GROUP BY sensor_id, observed_property, timestamp HAVING count(*) >= 2
"""
