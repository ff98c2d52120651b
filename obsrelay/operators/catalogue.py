"""The SensorThings catalogue derived from readings.

* Thing – the monitored asset, one per distinct asset name (or, with
  ``things='first'``, the asset of the first reading);
* Sensor – one per sensor id, its last reading deciding name and description
  (``grain='reading'`` gives one per reading instead);
* ObservedProperty – one per distinct property, in first-seen order, with a
  title-cased label;
* Datastream – one per sensor id, linking the three parents; its unit is
  repeated as name, symbol and definition and never converted.

"First" and "last" follow the arrival order (batch_id, pos).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.text import title_label
from obsrelay.operators.readings import distinct_readings, first_reading_per, last_reading_per, with_defaults
from obsrelay.session import materialize

CATALOGUE_FIELDS = ("sensor_name", "observed_property", "unit", "thing_name")


def _per_sensor(readings: DataFrame, grain: str) -> DataFrame:
    if grain == "sensor":
        return last_reading_per(readings, "sensor_id", *CATALOGUE_FIELDS)
    if grain == "reading":
        return distinct_readings(readings).select("batch_id", "pos", "sensor_id", *CATALOGUE_FIELDS)
    raise ValueError("grain must be 'sensor' or 'reading'")


def thing_struct(name: Column, connector: Connector) -> list[Column]:
    return [
        name.alias("name"),
        F.lit(connector.thing_description).alias("description"),
        F.struct(F.lit(connector.project).alias("project"), F.lit(connector.name).alias("connector")).alias("properties"),
    ]


def thing_entities(readings: DataFrame, connector: Connector = Connector(), things: str = "distinct") -> DataFrame:
    """Monitored assets: one per distinct asset name, or the first reading's asset."""
    rows = with_defaults(readings, connector).select("batch_id", "pos", "thing_name")
    firsts = first_reading_per(rows, "thing_name")
    if things == "first":
        first = firsts.agg(F.min(F.struct("first_batch_id", "first_pos", "thing_name")).alias("f"))
        firsts = first.select(
            F.coalesce(F.col("f.thing_name"), F.lit(connector.default_thing_name)).alias("thing_name"),
            F.col("f.first_batch_id").alias("first_batch_id"),
            F.col("f.first_pos").alias("first_pos"),
        )
    elif things != "distinct":
        raise ValueError("things must be 'distinct' or 'first'")
    return firsts.select(*thing_struct(F.col("thing_name"), connector), "first_batch_id", "first_pos")


def sensor_columns(connector: Connector) -> list[Column]:
    return [
        F.col("sensor_name").alias("name"),
        F.concat(F.col("observed_property"), F.lit(" sensor for the " + connector.sensor_label)).alias("description"),
        F.lit("application/json").alias("encodingType"),
        F.concat(F.lit(connector.sensor_metadata_prefix), F.col("sensor_id")).alias("metadata"),
    ]


def sensor_entities(readings: DataFrame, connector: Connector = Connector(), grain: str = "sensor") -> DataFrame:
    """Sensor entities, one per sensor id from its last reading."""
    rows = _per_sensor(readings, grain)
    keys = ["batch_id", "pos"] if grain == "reading" else []
    return rows.select(*keys, "sensor_id", *sensor_columns(connector))


def property_columns(key: Column, connector: Connector) -> list[Column]:
    return [
        title_label(key).alias("name"),
        F.concat(F.lit(connector.property_definition_prefix), key).alias("definition"),
        F.concat(F.lit("Observed property for "), key, F.lit(" values")).alias("description"),
    ]


def observed_property_entities(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Distinct observed properties with label, definition and first-seen position."""
    firsts = first_reading_per(readings.select("batch_id", "pos", "observed_property"), "observed_property")
    return firsts.select(
        F.col("observed_property").alias("key"),
        *property_columns(F.col("observed_property"), connector),
        "first_batch_id",
        "first_pos",
    )


def datastream_columns(connector: Connector) -> list[Column]:
    return [
        F.concat(F.col("sensor_name"), F.lit(" Datastream")).alias("name"),
        F.concat(F.lit("Datastream for "), F.col("sensor_name")).alias("description"),
        F.lit("OM_Measurement").alias("observationType"),
        F.struct(F.col("unit").alias("name"), F.col("unit").alias("symbol"), F.col("unit").alias("definition")).alias(
            "unitOfMeasurement"
        ),
        F.struct("sensor_id", "unit", F.lit(connector.name).alias("connector")).alias("properties"),
    ]


def datastream_entities(readings: DataFrame, connector: Connector = Connector(), grain: str = "sensor") -> DataFrame:
    """Datastream entities, one per sensor id from its last reading."""
    rows = _per_sensor(readings, grain)
    keys = ["batch_id", "pos"] if grain == "reading" else []
    return rows.select(
        *keys,
        "sensor_id",
        "sensor_name",
        F.col("observed_property").alias("observed_property_key"),
        *datastream_columns(connector),
    )


def thing_body(connector: Connector) -> Column:
    return F.to_json(F.struct(*thing_struct(F.col("thing_name"), connector)))


def sensor_body(connector: Connector) -> Column:
    return F.to_json(F.struct(*sensor_columns(connector)))


def property_body(connector: Connector) -> Column:
    return F.to_json(F.struct(*property_columns(F.col("observed_property"), connector)))


def entity_bodies(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Request bodies for Things, Sensors and ObservedProperties, local keys beside them."""
    rows = with_defaults(readings, connector)
    things = rows.select("thing_name").distinct().select(
        F.lit("thing").alias("kind"), F.col("thing_name").alias("key"), thing_body(connector).alias("body")
    )
    sensors = last_reading_per(rows, "sensor_id", "sensor_name", "observed_property").select(
        F.lit("sensor").alias("kind"), F.col("sensor_id").alias("key"), sensor_body(connector).alias("body")
    )
    properties = rows.select("observed_property").distinct().select(
        F.lit("observed_property").alias("kind"),
        F.col("observed_property").alias("key"),
        property_body(connector).alias("body"),
    )
    return things.unionByName(sensors).unionByName(properties)


def datastream_body(thing_id: Column, sensor_ref_id: Column, property_id: Column, connector: Connector) -> Column:
    """Datastream body with its three parent links; an unresolved link is an explicit null."""
    return F.to_json(
        F.struct(
            *datastream_columns(connector)[:4],
            F.struct(thing_id.alias("@iot.id")).alias("Thing"),
            F.struct(sensor_ref_id.alias("@iot.id")).alias("Sensor"),
            F.struct(property_id.alias("@iot.id")).alias("ObservedProperty"),
            datastream_columns(connector)[4],
        ),
        {"ignoreNullFields": "false"},
    )


def link_datastreams(readings: DataFrame, id_maps: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Datastreams with the server ids of their asset, sensor and property attached.

    ``id_maps`` is (kind, key, id) as given by
    :func:`obsrelay.operators.responses.entity_id_maps`.  A parent that was
    never resolved leaves a null link.
    """
    per_sensor = last_reading_per(with_defaults(readings, connector), "sensor_id", *CATALOGUE_FIELDS)
    id_maps = materialize(id_maps.select("kind", "key", "id"))

    def ids(kind: str, key: str, alias: str) -> DataFrame:
        return id_maps.filter(F.col("kind") == kind).select(F.col("key").alias(key), F.col("id").alias(alias))

    linked = (
        per_sensor.join(ids("sensor", "sensor_id", "sensor_ref_id"), "sensor_id", "left")
        .join(ids("thing", "thing_name", "thing_id"), "thing_name", "left")
        .join(ids("observed_property", "observed_property", "observed_property_id"), "observed_property", "left")
    )
    return linked.select(
        "sensor_id",
        "thing_id",
        "sensor_ref_id",
        "observed_property_id",
        datastream_body(F.col("thing_id"), F.col("sensor_ref_id"), F.col("observed_property_id"), connector).alias("body"),
    )


# The catalogue jobs' results with the default connector options, stated in DuckDB SQL for the tests.
_ORDER = "batch_id::HUGEINT * 4294967296 + pos"

THING_ENTITIES_SQL = f"""
WITH r AS (SELECT batch_id, pos, coalesce(thing_name, 'Wastewater Treatment Demo') AS thing_name FROM readings)
SELECT thing_name AS name, 'Demo asset for a wastewater cleaning digital twin testbed' AS description,
       struct_pack(project := 'SensorThings Testbed', connector := 'SensorThings Connector') AS properties,
       arg_min(batch_id, {_ORDER}) AS first_batch_id, arg_min(pos, {_ORDER}) AS first_pos
FROM r GROUP BY thing_name
"""

SENSOR_ENTITIES_SQL = f"""
WITH l AS (SELECT sensor_id, arg_max(sensor_name, {_ORDER}) AS sensor_name,
                  arg_max(observed_property, {_ORDER}) AS observed_property
           FROM readings GROUP BY sensor_id)
SELECT sensor_id, sensor_name AS name, observed_property || ' sensor for the testbed connector' AS description,
       'application/json' AS encodingType, 'https://example.org/sensors/' || sensor_id AS metadata
FROM l
"""

DATASTREAM_ENTITIES_SQL = f"""
WITH l AS (SELECT sensor_id, arg_max(sensor_name, {_ORDER}) AS sensor_name,
                  arg_max(observed_property, {_ORDER}) AS observed_property, arg_max(unit, {_ORDER}) AS unit
           FROM readings GROUP BY sensor_id)
SELECT sensor_id, sensor_name, observed_property AS observed_property_key,
       sensor_name || ' Datastream' AS name, 'Datastream for ' || sensor_name AS description,
       'OM_Measurement' AS observationType,
       struct_pack(name := unit, symbol := unit, definition := unit) AS unitOfMeasurement,
       struct_pack(sensor_id := sensor_id, unit := unit, connector := 'SensorThings Connector') AS properties
FROM l
"""

OBSERVED_PROPERTY_ENTITIES_SQL = f"""
WITH f AS (SELECT observed_property AS key, arg_min(batch_id, {_ORDER}) AS first_batch_id,
                  arg_min(pos, {_ORDER}) AS first_pos
           FROM readings GROUP BY observed_property)
SELECT key,
       array_to_string(list_transform(
         regexp_extract_all(replace(key, '_', ' '), '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+'),
         lambda x: upper(x[1]) || lower(x[2:])), '') AS name,
       'https://example.org/observed-properties/' || key AS definition,
       'Observed property for ' || key || ' values' AS description,
       first_batch_id, first_pos
FROM f
"""


def registration_documents(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Per landed batch, the registration preview: the Thing and every entity list.

    As in a single registration request, the batch's Thing is named by its
    first reading, Sensors and Datastreams are listed per reading in
    ``pos`` order, ObservedProperties once each in first-seen order, and the
    five endpoint URLs are null when no server is configured.
    """
    rows = with_defaults(distinct_readings(readings), connector)
    items = rows.select(
        "batch_id",
        "pos",
        "thing_name",
        "observed_property",
        F.struct("sensor_id", *sensor_columns(connector)).alias("sensor"),
        F.struct(
            "sensor_id",
            "sensor_name",
            F.col("observed_property").alias("observed_property_key"),
            *datastream_columns(connector),
        ).alias("datastream"),
    )
    per_batch = items.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "thing_name", "observed_property", "sensor", "datastream"))).alias("_items")
    )
    first_seen = F.array_distinct(F.col("_items.observed_property"))
    endpoints = F.create_map(
        *[
            item
            for key in ("thing", "sensor", "observed_property", "datastream", "observation")
            for item in (
                F.lit({"thing": "things", "sensor": "sensors", "observed_property": "observed_properties",
                       "datastream": "datastreams", "observation": "observations"}[key]),
                F.lit(connector.endpoint_for(key)).cast("string"),
            )
        ]
    )
    return per_batch.select(
        "batch_id",
        F.lit(connector.name).alias("connector"),
        F.lit(connector.mode).alias("mode"),
        F.struct(*thing_struct(F.col("_items")[0]["thing_name"], connector)).alias("thing"),
        F.col("_items.sensor").alias("sensors"),
        F.transform(first_seen, lambda key: F.struct(key.alias("key"), *property_columns(key, connector))).alias(
            "observed_properties"
        ),
        F.col("_items.datastream").alias("datastreams"),
        endpoints.alias("endpoints"),
    )
