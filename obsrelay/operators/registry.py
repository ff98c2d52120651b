"""The registry: an append-only log of sensor-to-datastream ids.

Each registration run appends rows under a new ``version``; version 0 is the
seed loaded from mapping documents.  The current map is a fold of the log:
per sensor, the usable (non-null, non-empty) id of the highest version wins,
so a failed registration never erases a working id and nothing is deleted.
Routing matches ``sensor_id`` exactly; case and blanks count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.json import strip_blanks
from obsrelay.operators.readings import distinct_readings
from obsrelay.session import materialize


def usable(datastream_id: Column) -> Column:
    return datastream_id.isNotNull() & (datastream_id != "")


def merge_registry(registry: DataFrame, as_of_version: int | None = None) -> DataFrame:
    """The current map: one row per sensor with its latest usable id and version."""
    log = registry.filter(usable(F.col("datastream_id")))
    if as_of_version is not None:
        log = log.filter(F.col("version") <= F.lit(as_of_version))
    return (
        log.groupBy("sensor_id")
        .agg(F.max(F.struct("version", "datastream_id")).alias("_latest"))
        .select(
            "sensor_id",
            F.col("_latest.datastream_id").alias("datastream_id"),
            F.col("_latest.version").alias("version"),
        )
    )


def registry_as_of(registry: DataFrame, version: int = 0) -> DataFrame:
    """The map as it stood after registration run ``version``."""
    return merge_registry(registry, as_of_version=version)


def lookup_join(big: DataFrame, lookup: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join a per-key lookup onto a large table.

    The lookup is written once, so that Spark knows its real size when it
    picks the join, and no side is computed again.
    """
    if lookup.isStreaming or big.isStreaming:
        return big.join(lookup, on, how)
    return big.join(materialize(lookup), on, how)


def route_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """The datastream of every reading by its sensor id alone; null when unmapped."""
    current = merge_registry(registry).select("sensor_id", "datastream_id")
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id"))
    return lookup_join(rows, current, "sensor_id", "left").select(
        "batch_id", "pos", "sensor_id", "datastream_id"
    )


def unmapped_readings(
    readings: DataFrame, registry: DataFrame, connector: Connector = Connector()
) -> DataFrame:
    """Readings whose sensor has no usable id, as failed outcomes that are not sent."""
    current = merge_registry(registry).select("sensor_id")
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id"))
    return lookup_join(rows, current, "sensor_id", "left_anti").select(
        "batch_id",
        "pos",
        "sensor_id",
        F.lit(False).alias("ok"),
        F.lit(connector.unmapped_message).alias("message"),
    )


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Sensors whose history holds more than one distinct usable id."""
    firsts = (
        registry.filter(usable(F.col("datastream_id")))
        .groupBy("sensor_id", "datastream_id")
        .agg(F.min("version").alias("first_version"), F.max("version").alias("last_version"))
    )
    return (
        firsts.groupBy("sensor_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("first_version", "datastream_id"))).alias("_ids"),
            F.max(F.struct("last_version", "datastream_id")).alias("_current"),
        )
        .filter(F.size("_ids") >= 2)
        .select(
            "sensor_id",
            F.col("_ids.datastream_id").alias("ids"),
            F.size("_ids").cast("int").alias("n_ids"),
            F.col("_current.datastream_id").alias("current_id"),
        )
    )


def shared_datastreams(registry: DataFrame) -> DataFrame:
    """Datastream ids that the current map gives to more than one sensor id."""
    return (
        merge_registry(registry)
        .groupBy("datastream_id")
        .agg(F.array_sort(F.collect_list("sensor_id")).alias("sensors"))
        .filter(F.size("sensors") >= 2)
        .select("datastream_id", "sensors", F.size("sensors").cast("int").alias("n_sensors"))
    )


def orphan_registry_entries(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Usable registry entries whose sensor never appears in readings."""
    seen = readings.select("sensor_id").distinct()
    return merge_registry(registry).join(seen, "sensor_id", "left_anti")


def unregistered_sensors(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Sensors sending readings without a usable id, with a near match in the map.

    ``near_match`` is the usable-map sensor id equal to this one once both are
    trimmed and lower-cased (the smallest such), a hint that only case or
    blanks prevent routing.
    """
    current = merge_registry(registry).select("sensor_id")
    per_sensor = (
        distinct_readings(readings.select("batch_id", "pos", "sensor_id", "timestamp"))
        .groupBy("sensor_id")
        .agg(F.count("*").alias("n_readings"), F.max("timestamp").alias("last_time"))
    )
    missing = per_sensor.join(current, "sensor_id", "left_anti")
    folded = current.groupBy(F.lower(strip_blanks(F.col("sensor_id"))).alias("_fold")).agg(
        F.min("sensor_id").alias("near_match")
    )
    return (
        missing.withColumn("_fold", F.lower(strip_blanks(F.col("sensor_id"))))
        .join(folded, "_fold", "left")
        .select("sensor_id", "n_readings", "last_time", "near_match")
    )


# The same results stated in DuckDB SQL (tables registered as views), for the tests.
USABLE_MAP_SQL = """
SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id, max(version) AS version
FROM registry
WHERE datastream_id IS NOT NULL AND datastream_id <> ''
GROUP BY sensor_id
"""

MERGE_REGISTRY_SQL = USABLE_MAP_SQL

REGISTRY_AS_OF_SQL = """
SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id, max(version) AS version
FROM registry
WHERE datastream_id IS NOT NULL AND datastream_id <> '' AND version <= 0
GROUP BY sensor_id
"""

REGISTRY_CONFLICTS_SQL = """
WITH u AS (
  SELECT sensor_id, datastream_id, min(version) AS first_version, max(version) AS last_version
  FROM registry WHERE datastream_id IS NOT NULL AND datastream_id <> ''
  GROUP BY sensor_id, datastream_id)
SELECT sensor_id,
       list(datastream_id ORDER BY first_version, datastream_id) AS ids,
       count(*)::INTEGER AS n_ids,
       arg_max(datastream_id, last_version) AS current_id
FROM u GROUP BY sensor_id HAVING count(*) >= 2
"""

SHARED_DATASTREAMS_SQL = f"""
WITH m AS ({USABLE_MAP_SQL})
SELECT datastream_id, list(sensor_id ORDER BY sensor_id) AS sensors, count(*)::INTEGER AS n_sensors
FROM m GROUP BY datastream_id HAVING count(*) >= 2
"""

ORPHAN_REGISTRY_ENTRIES_SQL = f"""
WITH m AS ({USABLE_MAP_SQL})
SELECT m.* FROM m WHERE sensor_id NOT IN (SELECT DISTINCT sensor_id FROM readings)
"""

ROUTE_READINGS_SQL = f"""
WITH m AS ({USABLE_MAP_SQL}),
     r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings)
SELECT r.batch_id, r.pos, r.sensor_id, m.datastream_id FROM r LEFT JOIN m USING (sensor_id)
"""

UNMAPPED_READINGS_SQL = f"""
WITH m AS ({USABLE_MAP_SQL}),
     r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings)
SELECT batch_id, pos, sensor_id, false AS ok,
       'No datastream mapping available for this sensor.' AS message
FROM r WHERE sensor_id NOT IN (SELECT sensor_id FROM m)
"""

UNREGISTERED_SENSORS_SQL = f"""
WITH m AS ({USABLE_MAP_SQL}),
     r AS (SELECT DISTINCT batch_id, pos, sensor_id, timestamp FROM readings),
     s AS (SELECT sensor_id, count(*) AS n_readings, max(timestamp) AS last_time FROM r
           WHERE sensor_id NOT IN (SELECT sensor_id FROM m) GROUP BY sensor_id),
     f AS (SELECT lower(regexp_replace(sensor_id, '^\\s+|\\s+$', '', 'g')) AS fold, min(sensor_id) AS near_match
           FROM m GROUP BY 1)
SELECT s.sensor_id, s.n_readings, s.last_time, f.near_match
FROM s LEFT JOIN f ON lower(regexp_replace(s.sensor_id, '^\\s+|\\s+$', '', 'g')) = f.fold
"""
