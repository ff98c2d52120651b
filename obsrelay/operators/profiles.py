"""Profiles of the feed: per sensor, asset, property, unit, batch and bridge.

All of them are aggregations with map-side combining, so a hot sensor or
asset costs one partial row per task rather than a skewed shuffle.
Distinct counts are exact: ``count(DISTINCT ...)`` where a group may hold
many values (two aggregation levels), ``size(collect_set(...))`` where it
holds a handful, such as the properties of one sensor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators.readings import dedupe_readings, distinct_readings, with_defaults
from obsrelay.operators.registry import lookup_join, merge_registry
from obsrelay.session import materialize
from obsrelay.sources.envelopes import SHAPE_MALFORMED


def sensor_inventory(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every sensor seen: volume, time span, latest name and whether it can be delivered."""
    rows = distinct_readings(
        readings.select("batch_id", "pos", "sensor_id", "sensor_name", "observed_property", "timestamp")
    )
    per_sensor = rows.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.max(F.struct("batch_id", "pos", "sensor_name")).alias("_last"),
        F.size(F.collect_set("observed_property")).cast("int").alias("n_properties"),
    )
    current = merge_registry(registry).select("sensor_id", "datastream_id")
    return lookup_join(per_sensor, current, "sensor_id", "left").select(
        "sensor_id",
        "n_readings",
        "first_time",
        "last_time",
        F.col("_last.sensor_name").alias("sensor_name"),
        "n_properties",
        "datastream_id",
        F.col("datastream_id").isNotNull().alias("mapped"),
    )


def thing_inventory(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Each monitored asset: sensors, properties and readings under its name."""
    rows = with_defaults(
        distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "timestamp", "thing_name")),
        connector,
    )
    return rows.groupBy("thing_name").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.array_sort(F.collect_set("observed_property")).alias("properties"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def reading_volume_hourly(readings: DataFrame) -> DataFrame:
    """Readings and reporting sensors per observed property and UTC hour of measurement."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "timestamp"))
    return rows.groupBy("observed_property", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count("*").alias("n_readings"), F.count_distinct("sensor_id").alias("n_sensors")
    )


def batch_profile(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Each landed batch: size, sensors, time span, routable readings and landed copies."""
    raw = readings.select("batch_id", "pos", "sensor_id", "timestamp")
    per_reading = raw.groupBy("batch_id", "pos").agg(
        F.first("sensor_id").alias("sensor_id"),
        F.first("timestamp").alias("timestamp"),
        (F.count("*") > 1).alias("duplicated"),
    )
    current = merge_registry(registry).select("sensor_id", F.lit(True).alias("mapped"))
    routed = lookup_join(per_reading, current, "sensor_id", "left")
    return routed.groupBy("batch_id").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
        F.count_if(F.coalesce(F.col("mapped"), F.lit(False))).alias("n_mapped"),
        F.count_if("duplicated").alias("n_duplicated"),
    )


def quality_flag_summary(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Per sensor, how its readings are flagged; odd spellings count as other."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "quality"))
    quality = F.coalesce(F.col("quality"), F.lit(connector.default_quality))
    return rows.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        F.count_if(quality == "good").alias("n_good"),
        F.count_if(quality == "suspect").alias("n_suspect"),
        F.count_if(quality == "bad").alias("n_bad"),
        F.count_if(~quality.isin("good", "suspect", "bad")).alias("n_other"),
    )


def sensor_property_conflicts(readings: DataFrame) -> DataFrame:
    """Sensors reporting more than one observed property into their single datastream."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property"))
    per_pair = rows.groupBy("sensor_id", "observed_property").agg(F.count("*").alias("n"))
    return (
        per_pair.groupBy("sensor_id")
        .agg(F.array_sort(F.collect_list("observed_property")).alias("properties"), F.sum("n").alias("n_readings"))
        .filter(F.size("properties") >= 2)
        .select("sensor_id", "properties", F.size("properties").cast("int").alias("n_properties"), "n_readings")
    )


def unit_profile(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Units each property is reported in, with volumes and whether a rule covers them."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "unit"))
    counts = rows.groupBy("observed_property", "unit").agg(
        F.count("*").alias("n_readings"), F.count_distinct("sensor_id").alias("n_sensors")
    )
    covered = rules.select("observed_property", "unit").distinct().withColumn("has_rule", F.lit(True))
    return lookup_join(counts, covered, ["observed_property", "unit"], "left").select(
        "observed_property", "unit", "n_readings", "n_sensors", F.coalesce("has_rule", F.lit(False)).alias("has_rule")
    )


def bridge_quality_report(validated_envelopes: DataFrame) -> DataFrame:
    """Per sending bridge: envelopes arrived, accepted, malformed or holding invalid readings.

    Takes the output of :func:`obsrelay.operators.validation.validate_envelopes`.
    """
    malformed = F.col("shape") == SHAPE_MALFORMED
    return validated_envelopes.groupBy("source").agg(
        F.count("*").alias("envelopes"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(~malformed & ~F.col("accepted")).alias("invalid"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).cast("long").alias("readings"),
        F.coalesce(F.sum("n_invalid"), F.lit(0)).cast("long").alias("invalid_readings"),
    )


def validation_error_summary(validated_readings: DataFrame) -> DataFrame:
    """Per reading field: elements failing on it and envelopes they spoil.

    Takes the output of :func:`obsrelay.operators.validation.validate_readings`.
    """
    failing = validated_readings.select("batch_id", F.explode("error_fields").alias("field"))
    per_envelope = failing.groupBy("field", "batch_id").agg(F.count("*").alias("n"))
    return per_envelope.groupBy("field").agg(
        F.sum("n").alias("n_elements"), F.count("*").alias("n_envelopes")
    )


def hourly_sensor_values(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Each sensor's measurements condensed to UTC hours, per property and unit.

    Values that are NaN or infinite are left out, and of a measurement that
    was submitted several times the earliest landed counts.  Units are never
    converted: a sensor that changed its unit has rows for both.
    """
    columns = ("batch_id", "pos", "sensor_id", "observed_property", "timestamp", "unit", "value", "thing_name")
    finite = readings.filter(F.abs("value") < F.lit(float("inf"))).select(*columns)
    rows = with_defaults(dedupe_readings(finite, columns), connector)
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    return (
        rows.groupBy("sensor_id", "observed_property", "unit", hour)
        .agg(
            F.max(F.struct("timestamp", "thing_name", "value")).alias("_last"),
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            "sensor_id",
            "observed_property",
            "unit",
            "hour",
            F.col("_last.thing_name").alias("thing_name"),
            "n",
            "min_value",
            "mean_value",
            "max_value",
            F.col("_last.value").alias("last_value"),
        )
    )


def resubmitted_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose body repeats an earlier one byte for byte.

    Bodies are grouped by their SHA-256 digest and length, so the shuffle
    moves 40 bytes per envelope rather than the bodies themselves; one body
    resubmitted many times is a hot group, which the partial aggregation
    collapses before the shuffle.  Digests are written once, so no body is
    read or hashed again when the repeated ones are joined back.
    """
    keyed = materialize(
        envelopes.select("batch_id", F.sha2("body", 256).alias("_digest"), F.length("body").alias("_len"))
    )
    groups = keyed.groupBy("_digest", "_len").agg(
        F.min("batch_id").alias("first_batch_id"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    return (
        lookup_join(keyed, groups, ["_digest", "_len"], "inner")
        .filter(F.col("batch_id") > F.col("first_batch_id"))
        .select("batch_id", "first_batch_id", "copies")
    )


def ingest_latency(valid: DataFrame) -> DataFrame:
    """Per bridge, seconds from measurement to arrival of its valid readings."""
    latency = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    return valid.select("source", latency.alias("latency")).groupBy("source").agg(
        F.count("*").alias("n_readings"),
        F.min("latency").alias("min_latency"),
        F.avg("latency").alias("mean_latency"),
        F.max("latency").alias("max_latency"),
    )


def future_timestamps(valid: DataFrame) -> DataFrame:
    """Valid readings stamped after their envelope arrived: device clocks running ahead."""
    ahead = (F.unix_micros("timestamp") - F.unix_micros("received_at")) / F.lit(1e6)
    return valid.filter(F.col("timestamp") > F.col("received_at")).select(
        "batch_id", "pos", "sensor_id", "timestamp", "received_at", ahead.alias("ahead_seconds")
    )


# The profiles' results stated in DuckDB SQL, for the tests.
_ROW_ORDER = "batch_id::HUGEINT * 4294967296 + pos"

SENSOR_INVENTORY_SQL = f"""
WITH m AS (
  SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id FROM registry
  WHERE datastream_id IS NOT NULL AND datastream_id <> '' GROUP BY sensor_id),
r AS (SELECT DISTINCT * FROM readings),
s AS (SELECT sensor_id, count(*) AS n_readings, min(timestamp) AS first_time, max(timestamp) AS last_time,
             arg_max(sensor_name, {_ROW_ORDER}) AS sensor_name,
             count(DISTINCT observed_property)::INTEGER AS n_properties
      FROM r GROUP BY sensor_id)
SELECT s.*, m.datastream_id, m.datastream_id IS NOT NULL AS mapped FROM s LEFT JOIN m USING (sensor_id)
"""

THING_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property, timestamp,
                  coalesce(thing_name, 'Wastewater Treatment Demo') AS thing_name FROM readings)
SELECT thing_name, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       list_sort(list(DISTINCT observed_property)) AS properties,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM r GROUP BY thing_name
"""

READING_VOLUME_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property, timestamp FROM readings)
SELECT observed_property, date_trunc('hour', timestamp) AS hour, count(*) AS n_readings,
       count(DISTINCT sensor_id) AS n_sensors
FROM r GROUP BY ALL
"""

BATCH_PROFILE_SQL = """
WITH m AS (
  SELECT DISTINCT sensor_id FROM registry WHERE datastream_id IS NOT NULL AND datastream_id <> ''),
per AS (SELECT batch_id, pos, any_value(sensor_id) AS sensor_id, any_value(timestamp) AS timestamp,
               count(*) > 1 AS duplicated
        FROM readings GROUP BY batch_id, pos)
SELECT batch_id, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       min(timestamp) AS min_time, max(timestamp) AS max_time,
       count(*) FILTER (WHERE sensor_id IN (SELECT sensor_id FROM m)) AS n_mapped,
       count(*) FILTER (WHERE duplicated) AS n_duplicated
FROM per GROUP BY batch_id
"""

QUALITY_FLAG_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, coalesce(quality, 'good') AS q FROM readings)
SELECT sensor_id, count(*) AS n_readings,
       count(*) FILTER (WHERE q = 'good') AS n_good,
       count(*) FILTER (WHERE q = 'suspect') AS n_suspect,
       count(*) FILTER (WHERE q = 'bad') AS n_bad,
       count(*) FILTER (WHERE q NOT IN ('good', 'suspect', 'bad')) AS n_other
FROM r GROUP BY sensor_id
"""

SENSOR_PROPERTY_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property FROM readings)
SELECT sensor_id, list_sort(list(DISTINCT observed_property)) AS properties,
       count(DISTINCT observed_property)::INTEGER AS n_properties, count(*) AS n_readings
FROM r GROUP BY sensor_id HAVING count(DISTINCT observed_property) >= 2
"""

UNIT_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property, unit FROM readings)
SELECT observed_property, unit, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
       EXISTS (SELECT 1 FROM sensor_rules s WHERE s.observed_property = r.observed_property AND s.unit = r.unit) AS has_rule
FROM r GROUP BY observed_property, unit
"""

RESUBMITTED_ENVELOPES_SQL = """
WITH g AS (SELECT body, min(batch_id) AS first_batch_id, count(*) AS copies FROM envelopes GROUP BY body)
SELECT e.batch_id, g.first_batch_id, g.copies FROM envelopes e JOIN g USING (body)
WHERE e.batch_id > g.first_batch_id
"""

HOURLY_SENSOR_VALUES_SQL = """
WITH r AS (
  SELECT sensor_id, observed_property, unit, value, timestamp, coalesce(thing_name, 'Wastewater Treatment Demo') AS thing_name
  FROM readings WHERE isfinite(value)
  QUALIFY row_number() OVER (PARTITION BY sensor_id, observed_property, timestamp ORDER BY batch_id, pos) = 1)
SELECT sensor_id, observed_property, unit, date_trunc('hour', timestamp) AS hour,
       arg_max(thing_name, timestamp) AS thing_name, count(*) AS n, min(value) AS min_value,
       avg(value) AS mean_value, max(value) AS max_value, arg_max(value, timestamp) AS last_value
FROM r GROUP BY ALL
"""
