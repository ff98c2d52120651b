"""Standard observations: the preview form and the body that is sent.

* The preview form has ``phenomenonTime``, ``result``, ``resultQuality`` and
  five descriptive ``parameters`` (sensor id and name, property, unit, asset).
* The body that is sent links the observation to its datastream with
  ``Datastream: {"@iot.id": id}`` and carries four parameters (no asset).

``phenomenonTime`` is the reading's instant rendered in its original offset
(:func:`obsrelay.functions.time.render_time`).  Bodies are built with
``to_json`` over a struct, entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.time import render_time
from obsrelay.operators.readings import distinct_readings, with_defaults
from obsrelay.operators.registry import lookup_join, merge_registry

READING_STRUCT_FIELDS = (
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


def phenomenon_time() -> Column:
    return render_time(F.col("timestamp"), F.col("tz"))


def normalize_timestamps(readings: DataFrame) -> DataFrame:
    """Each reading's time as ISO 8601 text in its original offset."""
    return distinct_readings(readings.select("batch_id", "pos", "timestamp", "tz")).select(
        "batch_id", "pos", "timestamp", "tz", phenomenon_time().alias("phenomenon_time")
    )


def preview_parameters() -> Column:
    return F.struct("sensor_id", "sensor_name", "observed_property", "unit", "thing_name")


def body_parameters() -> Column:
    return F.struct("sensor_id", "sensor_name", "observed_property", "unit")


def preview_payload() -> Column:
    """One preview observation as a struct (quality and asset already defaulted)."""
    return F.struct(
        phenomenon_time().alias("phenomenonTime"),
        F.col("value").alias("result"),
        F.col("quality").alias("resultQuality"),
        preview_parameters().alias("parameters"),
    )


def observation_previews(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Every typed reading in the preview form of a standard observation."""
    rows = with_defaults(distinct_readings(readings), connector)
    return rows.select("batch_id", "pos", preview_payload().alias("p")).select("batch_id", "pos", "p.*")


def observation_body(datastream_id: Column) -> Column:
    """JSON text of the observation that is sent to the server; an unknown datastream is an explicit null."""
    content = F.struct(
        F.col("phenomenonTime"),
        F.col("result"),
        F.col("resultQuality"),
        F.struct(datastream_id.alias("@iot.id")).alias("Datastream"),
        F.col("parameters"),
    )
    return F.when(datastream_id.isNull(), F.to_json(content, {"ignoreNullFields": "false"})).otherwise(F.to_json(content))


def observation_rows(routed: DataFrame, *carry: str) -> DataFrame:
    """Routed readings (with ``datastream_id``) to observation columns and body."""
    shaped = routed.select(
        *carry,
        "batch_id",
        "pos",
        "sensor_id",
        "datastream_id",
        phenomenon_time().alias("phenomenonTime"),
        F.col("value").alias("result"),
        F.col("quality").alias("resultQuality"),
        body_parameters().alias("parameters"),
    )
    return shaped.withColumn("body", observation_body(F.col("datastream_id")))


def routed_readings(readings: DataFrame, registry: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Readings (one per batch_id, pos) joined to their usable datastream id; unmapped dropped."""
    return with_datastreams(distinct_readings(readings), registry, connector)


def with_datastreams(rows: DataFrame, registry: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """:func:`routed_readings` for rows that hold each reading once already."""
    current = merge_registry(registry).select("sensor_id", "datastream_id")
    return lookup_join(with_defaults(rows, connector), current, "sensor_id", "inner")


def observation_bodies(readings: DataFrame, registry: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """The body that would be sent for every reading whose sensor has a usable id."""
    return observation_rows(routed_readings(readings, registry, connector)).drop("sensor_id")


def reading_struct() -> Column:
    return F.struct(*READING_STRUCT_FIELDS)


def document_item() -> Column:
    """One reading of a preview document: its position, the reading and its payload."""
    return F.struct("pos", reading_struct().alias("r"), preview_payload().alias("p"))


def document_columns(bundled: DataFrame, connector: Connector) -> DataFrame:
    """Preview document columns from a per-batch ``_items`` list of :func:`document_item`."""
    return bundled.select(
        "batch_id",
        F.lit(connector.name).alias("connector"),
        F.lit(connector.mode).alias("mode"),
        F.lit(connector.observations_endpoint).cast("string").alias("observations_endpoint"),
        F.col("_items.r").alias("readings"),
        F.col("_items.p").alias("payloads"),
    )


def bundle_documents(rows: DataFrame, connector: Connector) -> DataFrame:
    """Group typed readings (defaults applied) per batch into preview documents.

    One row per batch_id with the readings and their preview payloads in
    ``pos`` order.  A batch is bounded by what one request carries, so the
    per-batch list stays small.
    """
    bundled = rows.groupBy("batch_id").agg(F.array_sort(F.collect_list(document_item())).alias("_items"))
    return document_columns(bundled, connector)


def preview_documents(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Each landed batch's readings and preview payloads, in order, with connector details."""
    rows = with_defaults(distinct_readings(readings), connector)
    return bundle_documents(rows, connector)


# The observation jobs' results stated in DuckDB SQL, for the tests.
PHENOMENON_TIME_SQL = """
strftime(make_timestamp(lu), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN lu % 1000000 <> 0 THEN '.' || lpad((lu % 1000000)::VARCHAR, 6, '0') ELSE '' END
  || CASE WHEN tz IS NULL THEN '' WHEN tz IN ('Z', '+00:00', '-00:00') THEN 'Z' ELSE tz END
"""

LOCAL_MICROS_SQL = """
epoch_us(timestamp) + 1000000::BIGINT * CASE WHEN tz IS NULL OR tz = 'Z' THEN 0
  ELSE (CASE WHEN left(tz, 1) = '-' THEN -1 ELSE 1 END) * (substr(tz, 2, 2)::BIGINT * 3600 + substr(tz, 5, 2)::BIGINT * 60) END
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH r AS (SELECT DISTINCT batch_id, pos, timestamp, tz FROM readings),
l AS (SELECT *, {LOCAL_MICROS_SQL} AS lu FROM r)
SELECT batch_id, pos, timestamp, tz, {PHENOMENON_TIME_SQL} AS phenomenon_time FROM l
"""

OBSERVATION_PREVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings),
l AS (SELECT *, {LOCAL_MICROS_SQL} AS lu FROM r)
SELECT batch_id, pos, {PHENOMENON_TIME_SQL} AS phenomenonTime, value AS result,
       coalesce(quality, 'good') AS resultQuality,
       struct_pack(sensor_id := sensor_id, sensor_name := sensor_name, observed_property := observed_property,
                   unit := unit, thing_name := coalesce(thing_name, 'Wastewater Treatment Demo')) AS parameters
FROM l
"""
