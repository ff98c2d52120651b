"""Jobs over the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsrelay.config import Connector
from obsrelay.operators import responses as response_ops
from obsrelay.session import prepare, run_path
from obsrelay.sources.tables import read_table

LICENCE = "Creative Commons Attribution 4.0 International (CC BY 4.0), https://creativecommons.org/licenses/by/4.0/"


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def resolve_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The server id each logged response gave."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.resolve_entity_ids(responses)


def entity_id_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local key to server id, from each entity's latest response."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.entity_id_maps(responses)


def shape_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation and datastream responses as receipts."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.shape_receipts(responses)


def latest_response_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome and attempts of every requested entity or observation."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.latest_response_per_key(responses)


def delivery_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading as delivered, failed or never sent."""
    readings, responses = _load(spark, tables_dir, "readings", "responses")
    return response_ops.delivery_coverage(readings, responses)


def delivery_failures_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed requests per kind and status, and how many recovered."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.delivery_failures_by_status(responses)


def delivery_success_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation delivery reliability per hour."""
    (responses,) = _load(spark, tables_dir, "responses")
    return response_ops.delivery_success_rate_hourly(responses)


def delivery_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement-to-delivery latency per hour of measurement."""
    readings, responses = _load(spark, tables_dir, "readings", "responses")
    return response_ops.delivery_latency_hourly(readings, responses)


def publish_observations(
    spark: SparkSession, tables_dir: str, connector: Connector = Connector(), out: str | None = None
) -> DataFrame:
    """Write the observations that the server accepted as an open dataset and return it.

    ``{out}/observations`` holds the data, one folder per day, and
    ``{out}/licence`` the text of its licence.  A new dataset needs a new
    folder: an existing one is an error.
    """
    readings, responses = _load(spark, tables_dir, "readings", "responses")
    out = out or run_path(spark, "published")
    found = response_ops.published_observations(readings, responses, connector)
    # Balanced files of whole days: large days are split, small ones share a task.
    found.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/observations")
    spark.createDataFrame([(LICENCE,)], "value string").coalesce(1).write.text(f"{out}/licence")
    return spark.read.schema(found.schema).parquet(f"{out}/observations").select(*found.columns)
