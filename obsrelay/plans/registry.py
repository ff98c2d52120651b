"""Jobs over the registry log and mapping documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsrelay.config import Connector
from obsrelay.operators import registry as registry_ops
from obsrelay.session import prepare, run_path
from obsrelay.sources import registry_docs
from obsrelay.sources.tables import read_table


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def merge_registry(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Fold the registry log into the current map and write it as a snapshot."""
    (registry,) = _load(spark, tables_dir, "registry")
    path = snapshot_path or run_path(spark, "registry-snapshot")
    registry_ops.merge_registry(registry).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def registry_as_of(spark: SparkSession, tables_dir: str, version: int = 0) -> DataFrame:
    """The map as it stood after a given registration run."""
    (registry,) = _load(spark, tables_dir, "registry")
    return registry_ops.registry_as_of(registry, version)


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors whose history holds several usable ids."""
    (registry,) = _load(spark, tables_dir, "registry")
    return registry_ops.registry_conflicts(registry)


def shared_datastreams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datastream ids given to more than one sensor id."""
    (registry,) = _load(spark, tables_dir, "registry")
    return registry_ops.shared_datastreams(registry)


def orphan_registry_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable registry entries whose sensor never sends readings."""
    registry, readings = _load(spark, tables_dir, "registry", "readings")
    return registry_ops.orphan_registry_entries(registry, readings)


def route_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The datastream of every reading, null when unmapped."""
    readings, registry = _load(spark, tables_dir, "readings", "registry")
    return registry_ops.route_readings(readings, registry)


def unmapped_readings(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Readings that cannot be routed, as failed outcomes."""
    readings, registry = _load(spark, tables_dir, "readings", "registry")
    return registry_ops.unmapped_readings(readings, registry, connector)


def unregistered_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors sending readings without a usable id."""
    readings, registry = _load(spark, tables_dir, "readings", "registry")
    return registry_ops.unregistered_sensors(readings, registry)


def read_registry_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor-to-datastream pairs of every mapping document."""
    (docs,) = _load(spark, tables_dir, "registry_docs")
    return registry_docs.read_registry_seed(docs).select("doc_id", "sensor_id", "datastream_id")


def seed_registry(spark: SparkSession, tables_dir: str, registry_path: str | None = None) -> DataFrame:
    """One pair per sensor from the mapping documents, written as registry version 0."""
    (docs,) = _load(spark, tables_dir, "registry_docs")
    seed = registry_docs.seed_registry(docs)
    path = registry_path or run_path(spark, "registry-seed")
    seed.write.mode("errorifexists").parquet(path + "/pairs")
    written = spark.read.parquet(path + "/pairs")
    registry_docs.as_registry_rows(written, 0).write.mode("errorifexists").parquet(path + "/registry")
    return written
