"""Forwarding readings whose sensors may be registered later.

Readings and the registry log are read as one stream.  A reading passes at once
if its sensor has a datastream id; otherwise it waits, however long, and passes
when the registry brings the id.  It doesn't matter which table is ahead.

What is known and what waits are tables, one part per micro-batch: ``registry``
holds the current map after each one that changed it, ``routed`` the readings
with their ids, or without one when they have to wait.  Only sensors that are
new in the map send a micro-batch back to the waiting readings.  All of it is
joins, whose cost grows with the rows and not with the number of sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators import validation
from obsrelay.operators.observations import observation_previews
from obsrelay.operators.registry import merge_registry, usable
from obsrelay.sinks.delivery import receipts_of, send_observations
from obsrelay.sinks.transport import Transport
from obsrelay.streaming.common import (
    epoch_path,
    epochs_written,
    latest_snapshot,
    read_epochs,
    run_until_caught_up,
    write_epoch,
)

READING_FIELDS = {
    "batch_id": "bigint",
    "pos": "int",
    "sensor_name": "string",
    "observed_property": "string",
    "unit": "string",
    "value": "double",
    "instant": "bigint",
    "tz": "string",
    "quality": "string",
    "thing_name": "string",
}
_READING = ", ".join(f"{name} {kind}" for name, kind in READING_FIELDS.items())
_ROUTED = f"sensor_id string, datastream_id string, {_READING}"
_SENT = "batch_id bigint, pos int, sensor_id string, datastream_id string, status_code int, ok boolean, body string"


def arrivals(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Streamed readings and usable registry rows in one stream; only registry rows have a version."""
    arriving = readings.withColumn("instant", F.unix_micros("timestamp")).select("sensor_id", *READING_FIELDS)
    registered = registry.where(usable(F.col("datastream_id"))).select("sensor_id", "datastream_id", "version")
    return arriving.unionByName(registered, allowMissingColumns=True)


def route_arrivals(spark: SparkSession, out: str, epoch: int) -> None:
    """Write a micro-batch's readings, and the waiting ones that it releases, with their datastream ids."""
    arrived = spark.read.schema(f"{_ROUTED}, version bigint").parquet(epoch_path(f"{out}/arrived", epoch))
    readings = arrived.where("version is null").drop("version", "datastream_id")
    added = arrived.where("version is not null").select("sensor_id", "datastream_id", "version")
    known = latest_snapshot(spark, f"{out}/registry", before=epoch)
    if known is None:
        known = spark.createDataFrame([], added.schema)
    current = known
    if not added.isEmpty():
        write_epoch(merge_registry(known.unionByName(added)), f"{out}/registry", epoch)
        current = spark.read.schema(added.schema).parquet(epoch_path(f"{out}/registry", epoch))
        earlier = read_epochs(spark, f"{out}/routed", _ROUTED, before=epoch)
        if earlier is not None:
            waiting = earlier.where("datastream_id is null").drop("epoch", "datastream_id")
            new_sensors = current.join(known, "sensor_id", "left_anti").select("sensor_id")
            readings = readings.unionByName(waiting.join(new_sensors, "sensor_id", "left_semi"))
    routed = readings.join(current.select("sensor_id", "datastream_id"), "sensor_id", "left")
    write_epoch(routed, f"{out}/routed", epoch)


def hold_and_forward_stream(
    envelopes: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out: str,
    checkpoint: str,
) -> None:
    """Send accepted readings once their sensors are registered; hold the others.

    Each micro-batch writes what it routed, previews of the readings it holds,
    and the receipts of those it sends.  Without a server everything is held
    and goes out with the first run that has one.
    """
    spark = envelopes.sparkSession

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, f"{out}/arrived", epoch_id)
        route_arrivals(df.sparkSession, out, epoch_id)
        routed = _read_routed(df.sparkSession, out, epoch_id)
        held = routed if connector.observations_endpoint is None else routed.where("datastream_id is null")
        write_epoch(observation_previews(held, connector), f"{out}/previews", epoch_id)
        _send_routed(df.sparkSession, connector, transport, out)

    _send_routed(spark, connector, transport, out)
    # Landed files may hold few row groups, each a single task's work to parse.
    dealt = envelopes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch_id")
    readings = validation.accepted_readings_by_row(dealt, connector)
    run_until_caught_up(arrivals(readings, registry), checkpoint, batch)


def _read_routed(spark: SparkSession, out: str, epoch: int) -> DataFrame:
    rows = spark.read.schema(_ROUTED).parquet(epoch_path(f"{out}/routed", epoch))
    return rows.withColumn("timestamp", F.timestamp_micros("instant")).drop("instant")


def _send_routed(spark: SparkSession, connector: Connector, transport: Transport, out: str) -> None:
    """Send the routed readings of every epoch that has no report yet."""
    if connector.observations_endpoint is None:
        return
    for epoch in sorted(set(epochs_written(spark, f"{out}/routed")) - set(epochs_written(spark, f"{out}/report"))):
        ready = _read_routed(spark, out, epoch).where("datastream_id is not null")
        answers = send_observations(spark, ready, connector, transport, epoch_path(f"{out}/receipts", epoch))
        write_epoch(receipts_of(answers), f"{out}/report", epoch)


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per accepted reading: its receipt, or that it is still held."""
    routed = read_epochs(spark, f"{out}/routed", _ROUTED)
    sent = read_epochs(spark, f"{out}/report", _SENT)
    if routed is None:
        routed = spark.createDataFrame([], _ROUTED)
    keys = routed.select("batch_id", "pos", "sensor_id").distinct()
    sent = spark.createDataFrame([], _SENT) if sent is None else sent.drop("epoch")
    return keys.join(sent.drop("sensor_id"), ["batch_id", "pos"], "left").select(
        "batch_id", "pos", "sensor_id", F.col("ok").isNull().alias("held"),
        "datastream_id", "status_code", F.coalesce("ok", F.lit(False)).alias("ok"), "body",
    )
