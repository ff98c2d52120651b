"""Jobs for sites that are not registered yet: check what a run would send, then register and deliver in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.status import answered_ok
from obsrelay.operators.observations import observation_previews, observation_rows
from obsrelay.operators.readings import distinct_readings, with_defaults
from obsrelay.operators.registry import lookup_join, merge_registry
from obsrelay.plans.delivery import REHEARSAL, landed_readings, transport_for
from obsrelay.session import materialize, prepare, run_path
from obsrelay.sinks import registration
from obsrelay.sinks.delivery import deliver_observations
from obsrelay.sinks.registry_log import RegistryLog, with_log
from obsrelay.sinks.transport import Transport
from obsrelay.sources.tables import read_table


def onboard_and_forward(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    registry_log_path: str | None = None,
) -> DataFrame:
    """Register the sensors that raw envelopes bring along, then deliver all accepted readings.

    One outcome per accepted reading, as in ``ingest_and_forward``, and
    whether its sensor got its id in this run.  Readings of a sensor that could
    not be registered are reported as unmapped.  The new ids are written as
    the next registry version, to the log at ``registry_log_path`` if there is
    one; sensors that the log has already are not registered again.  Without a server nothing is sent
    and the previews are returned.
    """
    prepare(spark)
    envelopes, registry = (read_table(spark, tables_dir, name) for name in ("envelopes", "registry"))
    out = run_path(spark, "onboard")
    readings = landed_readings(envelopes, connector, out)
    if connector.server_root is None:
        return observation_previews(readings, connector)
    readings = materialize(readings)
    sender = transport or transport_for(connector)
    log = RegistryLog(spark, registry_log_path) if registry_log_path else None
    registry = with_log(registry, log)
    new_ids = registration.register_entities(
        readings, registry, connector, sender, f"{out}/registration", log=log
    ).new_registry_rows
    delivery = deliver_observations(
        readings,
        registry.unionByName(new_ids),
        connector,
        sender,
        receipts_path=f"{out}/receipts",
        preview_if_unregistered=False,
    )
    fresh = new_ids.select("sensor_id", F.lit(True).alias("_fresh"))
    return delivery.report().join(fresh, "sensor_id", "left").select(
        "batch_id",
        "pos",
        "sensor_id",
        "datastream_id",
        "status_code",
        "ok",
        "body",
        "message",
        F.coalesce("_fresh", F.lit(False)).alias("newly_registered"),
    )


def plan_next_run(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Every request that registering the catalogue and then resuming delivery would make; sends nothing.

    Registrations are taken to succeed, so readings of sensors still to be
    registered are planned too.  Ids that only the run itself would give are
    null, also inside the bodies.  ``attempt`` counts on from the response log.
    """
    prepare(spark)
    readings, registry, responses = (read_table(spark, tables_dir, name) for name in ("readings", "registry", "responses"))
    todo = materialize(registration.candidates(readings, registry, connector))
    tried = responses.filter(F.col("kind") != "observation").groupBy("kind", "key").agg(F.max("attempt").alias("_last"))
    entities = (
        registration.planned_entities(todo, connector)
        .join(tried, ["kind", "key"], "left")
        .withColumn("datastream_id", F.lit(None).cast("string"))
    )
    sent = responses.filter(F.col("kind") == "observation").groupBy("batch_id", "pos").agg(
        F.max("attempt").alias("_last"), F.coalesce(F.max(answered_ok(F.col("status_code"))), F.lit(False)).alias("_arrived")
    )
    current = merge_registry(registry).select("sensor_id", "datastream_id")
    pending = (
        lookup_join(with_defaults(distinct_readings(readings), connector), current, "sensor_id", "left")
        .join(sent, ["batch_id", "pos"], "left")
        .filter(~F.coalesce("_arrived", F.lit(False)))
    )
    observations = observation_rows(pending, "_last").select(
        F.lit("observation").alias("kind"),
        F.concat_ws(":", F.col("batch_id").cast("string"), F.col("pos").cast("string")).alias("key"),
        "_last",
        "datastream_id",
        "body",
    )
    endpoint = F.lit(None).cast("string")
    for kind in ("thing", "sensor", "observed_property", "datastream", "observation"):
        endpoint = F.when(F.col("kind") == kind, F.lit(connector.endpoint_for(kind)).cast("string")).otherwise(endpoint)
    return entities.unionByName(observations).select(
        "kind",
        "key",
        (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt"),
        endpoint.alias("endpoint"),
        "datastream_id",
        "body",
    )
