"""Catalogue jobs: derive entities from readings and register them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators import catalogue
from obsrelay.operators.responses import entity_id_maps
from obsrelay.plans.delivery import REHEARSAL, transport_for
from obsrelay.session import prepare, run_path
from obsrelay.sinks import registration
from obsrelay.sinks.registry_log import RegistryLog
from obsrelay.sinks.sensor_table import last_readings
from obsrelay.sinks.transport import Transport
from obsrelay.sources.tables import read_table


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def thing_entities(spark: SparkSession, tables_dir: str, connector: Connector = Connector(), things: str = "distinct") -> DataFrame:
    """Monitored assets named in readings."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.thing_entities(rows, connector, things)


def sensor_entities(spark: SparkSession, tables_dir: str, connector: Connector = Connector(), grain: str = "sensor") -> DataFrame:
    """One Sensor entity per sensor id."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.sensor_entities(rows, connector, grain)


def datastream_entities(spark: SparkSession, tables_dir: str, connector: Connector = Connector(), grain: str = "sensor") -> DataFrame:
    """One Datastream entity per sensor id."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.datastream_entities(rows, connector, grain)


def observed_property_entities(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Distinct observed properties with their labels."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.observed_property_entities(rows, connector)


def entity_bodies(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Request bodies of Things, Sensors and ObservedProperties."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.entity_bodies(rows, connector)


def link_datastreams(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Datastreams with their parents' server ids from the response log."""
    rows, responses = _load(spark, tables_dir, "readings", "responses")
    return catalogue.link_datastreams(rows, entity_id_maps(responses), connector)


def registration_documents(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Per landed batch, the registration preview of its readings."""
    (rows,) = _load(spark, tables_dir, "readings")
    return catalogue.registration_documents(rows, connector)


def _register(spark, tables_dir, connector, transport, registry_log_path, skip_known=True, sensors_path=None) -> registration.Registration:
    rows, registry = _load(spark, tables_dir, "readings", "registry")
    if sensors_path:
        rows = last_readings(rows, sensors_path)
    log = RegistryLog(spark, registry_log_path) if registry_log_path else None
    return registration.register_entities(
        rows, registry, connector, transport or transport_for(connector), run_path(spark, "registration"), skip_known, log
    )


def register_entities(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    registry_log_path: str | None = None,
    skip_known: bool = True,
    sensors_path: str | None = None,
) -> DataFrame:
    """Register unregistered sensors' entities; one receipt per entity considered.

    The new datastream ids are written as the next registry version.  With
    ``registry_log_path`` they go to that registry log, which later runs read
    too, so they register only what is still missing.
    ``skip_known=False`` registers every sensor again, known ones included.
    With ``sensors_path`` each sensor's last reading is kept there, and a run
    reads only the batches that landed after the one before.
    """
    return _register(spark, tables_dir, connector, transport, registry_log_path, skip_known, sensors_path).entities


def register_catalogue(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    registry_log_path: str | None = None,
    sensors_path: str | None = None,
) -> DataFrame:
    """Register the catalogue and report the outcome per sensor considered; paths as in :func:`register_entities`."""
    done = _register(spark, tables_dir, connector, transport, registry_log_path, sensors_path=sensors_path)
    if done.sensors is None:
        return done.entities
    return done.sensors


def register_with_retries(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    max_attempts: int = 3,
    registry_log_path: str | None = None,
) -> DataFrame:
    """Register in rounds with retries; one row per entity.

    ``registry_log_path`` is read and appended to as in :func:`register_entities`.
    """
    rows, registry = _load(spark, tables_dir, "readings", "registry")
    done = registration.register_with_retries(
        rows, registry, connector, transport or transport_for(connector), run_path(spark, "registration"), max_attempts,
        log=RegistryLog(spark, registry_log_path) if registry_log_path else None,
    )
    return done.select("kind", "key", F.col("attempts").cast("int").alias("attempts"), "ok", "id")
