"""Registering the catalogue with the server.

Only sensors without a usable registry id are considered (``skip_known``).
For each, its last reading names the sensor, property, unit and asset.  The
requests go in two stages, each written as receipts before the next reads
them:

1. parents – one Thing per distinct asset name, one Sensor per sensor, one
   ObservedProperty per distinct property;
2. Datastreams – one per sensor, requested only when its Thing, Sensor and
   ObservedProperty all got ids; otherwise it is held back.

An id is taken only from a response with status below 400.  The new
datastream ids are appended to the registry log as a new version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.ids import with_server_id
from obsrelay.functions.status import first_chars, receipt_ok
from obsrelay.operators.catalogue import CATALOGUE_FIELDS, datastream_body, property_body, sensor_body, thing_body
from obsrelay.operators.readings import last_reading_per, with_defaults
from obsrelay.operators.registry import lookup_join, merge_registry, usable
from obsrelay.session import materialize
from obsrelay.sinks.registry_log import RegistryLog, with_log
from obsrelay.sinks.requests import send_requests
from obsrelay.sinks.transport import Transport

@dataclass
class Registration:
    mode: str
    entities: DataFrame
    sensors: DataFrame | None
    new_registry_rows: DataFrame | None


def candidates(readings: DataFrame, registry: DataFrame, connector: Connector, skip_known: bool = True) -> DataFrame:
    """Per sensor to register: the fields of its last reading."""
    per_sensor = last_reading_per(with_defaults(readings, connector), "sensor_id", *CATALOGUE_FIELDS)
    if skip_known:
        known = merge_registry(registry).select("sensor_id")
        per_sensor = per_sensor.join(known, "sensor_id", "left_anti")
    return per_sensor


def taken_id(status: Column, resolved: Column) -> Column:
    """The server id of an answer, only when its status is below 400."""
    return F.when(status.isNotNull() & (status < 400), resolved)


def attempt_key(key: Column, attempt: Column) -> Column:
    """Request key of an attempt: the entity key, then ':{attempt}' from the second try."""
    return F.when(attempt <= 1, key).otherwise(F.concat(key, F.lit(":"), attempt.cast("string")))


def parent_requests(todo: DataFrame, connector: Connector, attempt: Column | None = None) -> DataFrame:
    """Thing, Sensor and ObservedProperty request rows for the sensors to register."""
    attempt = F.lit(1) if attempt is None else attempt
    things = todo.select("thing_name").distinct().select(
        F.lit("thing").alias("_kind"), F.col("thing_name").alias("entity_key"), thing_body(connector).alias("_body"),
        F.lit(connector.endpoint_for("thing")).alias("_url"),
    )
    sensors = todo.select(
        F.lit("sensor").alias("_kind"), F.col("sensor_id").alias("entity_key"), sensor_body(connector).alias("_body"),
        F.lit(connector.endpoint_for("sensor")).alias("_url"),
    )
    properties = todo.select("observed_property").distinct().select(
        F.lit("observed_property").alias("_kind"),
        F.col("observed_property").alias("entity_key"),
        property_body(connector).alias("_body"),
        F.lit(connector.endpoint_for("observed_property")).alias("_url"),
    )
    rows = things.unionByName(sensors).unionByName(properties)
    return rows.withColumn("attempt", attempt.cast("int")).withColumn(
        "_key", attempt_key(F.col("entity_key"), F.col("attempt"))
    )


def linked(todo: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Sensors to register with the ids their three parents got (null when none)."""

    def ids(kind: str, key: str, name: str) -> DataFrame:
        return parent_ids.filter(F.col("kind") == kind).select(F.col("key").alias(key), F.col("id").alias(name))

    # Things and properties are few and shared by many sensors: their id maps
    # go through the size-checked broadcast, so a common asset adds no skew.
    with_sensor = todo.join(ids("sensor", "sensor_id", "sensor_ref_id"), "sensor_id", "left")
    with_thing = lookup_join(with_sensor, ids("thing", "thing_name", "thing_id"), "thing_name", "left")
    return lookup_join(with_thing, ids("observed_property", "observed_property", "property_id"), "observed_property", "left")


def parents_ready() -> Column:
    return F.col("thing_id").isNotNull() & F.col("sensor_ref_id").isNotNull() & F.col("property_id").isNotNull()


def datastream_requests(ready: DataFrame, connector: Connector, attempt: Column | None = None) -> DataFrame:
    attempt = F.lit(1) if attempt is None else attempt
    rows = ready.select(
        F.lit("datastream").alias("_kind"),
        F.col("sensor_id").alias("entity_key"),
        datastream_body(F.col("thing_id"), F.col("sensor_ref_id"), F.col("property_id"), connector).alias("_body"),
        F.lit(connector.endpoint_for("datastream")).alias("_url"),
        attempt.cast("int").alias("attempt"),
    )
    return rows.withColumn("_key", attempt_key(F.col("entity_key"), F.col("attempt")))


def planned_entities(todo: DataFrame, connector: Connector) -> DataFrame:
    """(kind, key, body) of all entities to register; the Datastreams' parents have no ids yet."""
    none = F.lit(None).cast("string")
    streams = todo.select(
        F.lit("datastream").alias("_kind"), F.col("sensor_id").alias("entity_key"),
        datastream_body(none, none, none, connector).alias("_body"),
    )
    parents = parent_requests(todo, connector).select("_kind", "entity_key", "_body")
    return parents.unionByName(streams).withColumnsRenamed({"_kind": "kind", "entity_key": "key", "_body": "body"})


def entity_receipts(answers: DataFrame, with_attempt: bool = False) -> DataFrame:
    """Answers to entity requests as receipts: outcome, the id taken and the first 500 characters."""
    ok = receipt_ok(F.col("status_code"))
    answers = with_server_id(answers, body="response", out="_resolved")
    return answers.select(
        F.col("_kind").alias("kind"),
        F.col("entity_key").alias("key"),
        *(["attempt"] if with_attempt else []),
        F.lit(True).alias("requested"),
        "status_code",
        ok.alias("ok"),
        F.when(ok, taken_id(F.col("status_code"), F.col("_resolved"))).alias("id"),
        first_chars(F.col("response")).alias("body"),
    )


def register_entities(
    readings: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out_path: str,
    skip_known: bool = True,
    log: RegistryLog | None = None,
) -> Registration:
    """Register parents, then datastreams; write receipts and append the new ids to the registry log.

    Sensors with an id in the log count as known.  Without a log, the new
    version is written under ``out_path``.
    """
    spark: SparkSession = readings.sparkSession
    if log is not None:
        registry = with_log(registry, log)
    if connector.server_root is None:
        todo = candidates(readings, registry, connector, skip_known)
        preview = planned_entities(todo, connector).select(
            "kind", "key", F.lit(False).alias("requested"), F.lit(None).cast("int").alias("status_code"),
            F.lit(False).alias("ok"), F.lit(None).cast("string").alias("id"), "body",
        )
        return Registration("preview", preview, None, None)
    log = log or RegistryLog(spark, f"{out_path}/registry-version")

    candidates(readings, registry, connector, skip_known).write.mode("errorifexists").parquet(f"{out_path}/candidates")
    todo = spark.read.parquet(f"{out_path}/candidates")

    parent_answers = send_requests(parent_requests(todo, connector), transport, ["entity_key", "_kind"], f"{out_path}/parents", connector)
    parents = materialize(entity_receipts(parent_answers))
    with_links = linked(todo, parents.select("kind", "key", "id"))
    ready = datastream_requests(with_links.filter(parents_ready()), connector)
    ds_answers = send_requests(ready, transport, ["entity_key"], f"{out_path}/datastreams", connector)
    datastreams = materialize(entity_receipts(ds_answers))
    held = with_links.filter(~parents_ready()).select(
        F.lit("datastream").alias("kind"),
        F.col("sensor_id").alias("key"),
        F.lit(False).alias("requested"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(False).alias("ok"),
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast("string").alias("body"),
    )
    entities = parents.unionByName(datastreams).unionByName(held)
    sensors = todo.select("sensor_id").join(
        datastreams.select(F.col("key").alias("sensor_id"), "id", "status_code", "ok"), "sensor_id", "left"
    ).select(
        "sensor_id",
        F.col("id").alias("datastream_id"),
        "status_code",
        F.coalesce(F.col("ok"), F.lit(False)).alias("ok"),
        F.col("ok").isNull().alias("held_back"),
    )
    return Registration("live", entities, sensors, _append_ids(datastreams, registry, log))


def _append_ids(entities: DataFrame, registry: DataFrame, log: RegistryLog) -> DataFrame:
    """Append the ids of registered datastreams as the registry's next version."""
    ids = entities.filter((F.col("kind") == "datastream") & F.col("ok") & usable(F.col("id")))
    last = registry.agg(F.max("version")).first()[0]
    return log.append(ids.select(F.col("key").alias("sensor_id"), F.col("id").alias("datastream_id")), 0 if last is None else last)


def register_with_retries(
    readings: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out_path: str,
    max_attempts: int = 3,
    skip_known: bool = True,
    log: RegistryLog | None = None,
) -> DataFrame:
    """Register in rounds, retrying failed entities, until no request is possible.

    An answer without an id is tried again as a failed one is.
    Each round requests every entity without an id that has attempts left –
    for a Datastream only once its three parents have ids – and writes its
    receipts and the updated entity state before the next round reads them.
    The number of rounds is bounded by ``2 * max_attempts``.  Returns one row
    per entity: kind, key, attempts, ok, id.  Without a server nothing is
    sent and every entity has no attempts.
    """
    spark: SparkSession = readings.sparkSession
    if log is not None:
        registry = with_log(registry, log)
    if connector.server_root is None:
        preview = register_entities(readings, registry, connector, transport, out_path, skip_known).entities
        return preview.select("kind", "key", F.lit(0).alias("attempts"), "ok", "id")
    candidates(readings, registry, connector, skip_known).write.mode("errorifexists").parquet(f"{out_path}/candidates")
    todo = spark.read.parquet(f"{out_path}/candidates")
    bodies = parent_requests(todo, connector).select(
        F.col("_kind").alias("kind"), F.col("entity_key").alias("key"), "_body", "_url"
    )
    start = bodies.select("kind", "key").unionByName(
        todo.select(F.lit("datastream").alias("kind"), F.col("sensor_id").alias("key"))
    ).select(
        "kind", "key", F.lit(0).alias("attempts"), F.lit(False).alias("ok"), F.lit(None).cast("string").alias("id")
    )
    state_path = f"{out_path}/state-0"
    start.write.mode("errorifexists").parquet(state_path)
    state = spark.read.parquet(state_path)
    round_no = 0
    while True:
        round_no += 1
        open_parents = state.filter((F.col("kind") != "datastream") & F.col("id").isNull() & (F.col("attempts") < max_attempts))
        parent_rows = open_parents.join(bodies, ["kind", "key"]).select(
            F.col("kind").alias("_kind"),
            F.col("key").alias("entity_key"),
            "_body",
            "_url",
            (F.col("attempts") + 1).cast("int").alias("attempt"),
        ).withColumn("_key", attempt_key(F.col("entity_key"), F.col("attempt")))
        parent_ids = state.filter((F.col("kind") != "datastream") & F.col("ok")).select("kind", "key", "id")
        open_streams = state.filter((F.col("kind") == "datastream") & F.col("id").isNull() & (F.col("attempts") < max_attempts))
        ready = (
            linked(todo, parent_ids)
            .filter(parents_ready())
            .join(open_streams.select(F.col("key").alias("sensor_id"), "attempts"), "sensor_id")
        )
        stream_rows = datastream_requests(ready, connector, F.col("attempts") + 1)
        requests = parent_rows.unionByName(stream_rows)
        if requests.isEmpty():
            break
        answers = send_requests(requests, transport, ["entity_key", "_kind"], f"{out_path}/receipts/round={round_no}", connector)
        receipts = materialize(entity_receipts(answers, with_attempt=True))
        outcome = receipts.select(
            "kind",
            "key",
            F.col("ok").alias("_ok"),
            F.col("id").alias("_id"),
            F.lit(True).alias("_tried"),
        )
        updated = state.join(outcome, ["kind", "key"], "left").select(
            "kind",
            "key",
            (F.col("attempts") + F.when(F.col("_tried"), 1).otherwise(0)).cast("int").alias("attempts"),
            (F.col("ok") | F.coalesce(F.col("_ok"), F.lit(False))).alias("ok"),
            F.coalesce("id", F.when(F.col("_ok"), F.col("_id"))).alias("id"),
        )
        state_path = f"{out_path}/state-{round_no}"
        updated.write.mode("errorifexists").parquet(state_path)
        state = spark.read.parquet(state_path)
    _append_ids(state, registry, log or RegistryLog(spark, f"{out_path}/registry-version"))
    return state
