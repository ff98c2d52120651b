"""Continuous jobs over envelopes, readings, responses and the registry as they land.

Every job is a function ``(stream inputs, out, checkpoint) -> None`` that
runs until the landed data is processed, plus a reader that returns its
current result.  The stateful ones keep their state either in Spark's
state store (grouped aggregations, duplicate removal) or in epoch-versioned
tables they write (running folds and receipts), never in driver memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators import profiles, validation
from obsrelay.operators.observations import observation_previews
from obsrelay.operators.readings import with_defaults
from obsrelay.operators.registry import merge_registry
from obsrelay.operators.responses import success_counts
from obsrelay.operators.sequences import previous_values
from obsrelay.operators.checks import gap_thresholds
from obsrelay.session import materialize
from obsrelay.sinks.delivery import deliver_observations
from obsrelay.sinks.transport import Transport
from obsrelay.streaming.common import (
    epoch_path,
    epochs_written,
    keep_state_on_disk,
    latest_per_key,
    latest_snapshot,
    path_exists,
    read_epochs,
    run_until_caught_up,
    write_epoch,
)
from obsrelay.plans.delivery import landed_readings
from obsrelay.plans.ingest import preview_envelopes

def preview_stream(envelopes: DataFrame, out: str, checkpoint: str, connector: Connector = Connector()) -> None:
    """Preview documents for accepted envelopes, written per micro-batch."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(preview_envelopes(df, connector), out, epoch_id)

    run_until_caught_up(envelopes, checkpoint, batch)


def _report_schema() -> str:
    return (
        "batch_id bigint, pos int, sensor_id string, datastream_id string, "
        "status_code int, ok boolean, body string, message string"
    )


def _deliver_epoch(
    spark: SparkSession,
    rows: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out: str,
    epoch_id: int,
) -> None:
    """Deliver one micro-batch of typed readings, or hold it while there is no server or registry.

    Held readings are written with their previews and delivered, under their
    own epoch, as soon as both are there.
    """
    if connector.observations_endpoint is None or registry.isEmpty():
        write_epoch(rows, f"{out}/held", epoch_id)
        write_epoch(observation_previews(rows, connector), f"{out}/previews", epoch_id)
        return
    _deliver_held(spark, registry, connector, transport, out, before=epoch_id)
    _send_epoch(spark, rows, registry, connector, transport, out, epoch_id)


def _deliver_held(
    spark: SparkSession, registry: DataFrame, connector: Connector, transport: Transport, out: str, before: int | None = None
) -> None:
    """Deliver the epochs that were held and have no report yet."""
    held = [e for e in epochs_written(spark, f"{out}/held") if before is None or e < before]
    if not held or connector.observations_endpoint is None or registry.isEmpty():
        return
    for epoch in held:
        if not path_exists(spark, epoch_path(f"{out}/report", epoch) + "/_SUCCESS"):
            rows = spark.read.parquet(epoch_path(f"{out}/held", epoch))
            _send_epoch(spark, rows, registry, connector, transport, out, epoch)


def _send_epoch(
    spark: SparkSession,
    rows: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out: str,
    epoch_id: int,
) -> None:
    """Send an epoch's readings and report on them; a replay sends only what has no receipt yet."""
    path = epoch_path(f"{out}/receipts", epoch_id)
    report = deliver_observations(rows, registry, connector, transport, path, preview_if_unregistered=False).report()
    write_epoch(report, f"{out}/report", epoch_id)


def forward_stream(
    envelopes: DataFrame,
    registry_reader,
    connector: Connector,
    transport: Transport,
    out: str,
    checkpoint: str,
) -> None:
    """Validate, quarantine and deliver envelopes as they land.

    ``registry_reader()`` is called for every micro-batch, so routing uses the
    registry as it stands then.  Receipts and reports are written per epoch;
    a replayed epoch sends only what has no receipt yet.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        rows = landed_readings(df, connector, epoch_path(f"{out}/landing", epoch_id))
        _deliver_epoch(spark, rows, registry_reader(), connector, transport, out, epoch_id)

    _deliver_held(envelopes.sparkSession, registry_reader(), connector, transport, out)
    run_until_caught_up(envelopes, checkpoint, batch)


def deliver_stream(
    readings: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out: str,
    checkpoint: str,
) -> None:
    """Deliver typed readings as they land, once per (batch_id, pos): the state store keeps the keys seen, on disk."""
    spark = readings.sparkSession
    keep_state_on_disk(spark)

    def batch(df: DataFrame, epoch_id: int) -> None:
        _deliver_epoch(df.sparkSession, with_defaults(df, connector), registry, connector, transport, out, epoch_id)

    _deliver_held(spark, registry, connector, transport, out)
    run_until_caught_up(readings.dropDuplicates(["batch_id", "pos"]), checkpoint, batch)


def read_report(spark: SparkSession, out: str) -> DataFrame:
    rows = read_epochs(spark, f"{out}/report", _report_schema())
    if rows is None:
        return spark.createDataFrame([], _report_schema())
    return rows.drop("epoch")


def _fold(spark: SparkSession, out: str, epoch_id: int, partial: DataFrame, keys: list[str], sums: list[str]) -> None:
    """Add a micro-batch's partial sums to the latest snapshot and write the new one."""
    previous = latest_snapshot(spark, out, before=epoch_id)
    merged = partial if previous is None else previous.unionByName(partial)
    folded = merged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    write_epoch(folded, out, epoch_id)


def validation_error_stream(envelopes: DataFrame, out: str, checkpoint: str) -> None:
    """Running per-field validation failure counts.

    An envelope lies wholly in one micro-batch, so its distinct-envelope
    counts are exact per batch and add up across batches.
    """

    def batch(df: DataFrame, epoch_id: int) -> None:
        partial = profiles.validation_error_summary(validation.validate_readings(df))
        _fold(df.sparkSession, out, epoch_id, partial, ["field"], ["n_elements", "n_envelopes"])

    run_until_caught_up(envelopes, checkpoint, batch)


def success_rate_stream(responses: DataFrame, out: str, checkpoint: str) -> None:
    """Hourly observation delivery counts, each response counted once however often it was logged.

    Seen response ids live in the state store, so a micro-batch reads no
    earlier one's output but the latest counts.
    """
    keep_state_on_disk(responses.sparkSession)
    rows = (
        responses.filter(F.col("kind") == "observation")
        .dropDuplicates(["response_id"])
        .select(F.date_trunc("hour", "attempted_at").alias("window_start"), "status_code")
    )

    def batch(df: DataFrame, epoch_id: int) -> None:
        partial = success_counts(df, F.col("window_start"))
        counts = ["attempts", "ok", "http_failed", "transport_failed"]
        _fold(df.sparkSession, f"{out}/counts", epoch_id, partial, ["window_start"], counts)

    run_until_caught_up(rows, checkpoint, batch)


def read_success_rates(spark: SparkSession, out: str) -> DataFrame:
    counts = latest_snapshot(spark, f"{out}/counts")
    if counts is None:
        return spark.createDataFrame(
            [], "window_start timestamp, attempts bigint, ok bigint, http_failed bigint, transport_failed bigint, success_rate double"
        )
    return counts.withColumn("success_rate", F.col("ok") / F.col("attempts"))


def registry_stream(registry_log: DataFrame, out: str, checkpoint: str) -> None:
    """The current sensor-to-datastream map, rewritten after each micro-batch."""

    def batch(df: DataFrame, epoch_id: int) -> None:
        previous = latest_snapshot(df.sparkSession, out, before=epoch_id)
        log = df.select("sensor_id", "datastream_id", "version")
        if previous is not None:
            log = log.unionByName(previous)
        write_epoch(merge_registry(log), out, epoch_id)

    run_until_caught_up(registry_log, checkpoint, batch)


def _aggregate_updates(aggregated: DataFrame, out: str, checkpoint: str) -> None:
    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, out, epoch_id)

    run_until_caught_up(aggregated, checkpoint, batch, output_mode="update")


def read_updates(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    rows = read_epochs(spark, out)
    if rows is None:
        return spark.createDataFrame([], schema)
    return latest_per_key(rows, keys)


def last_seen_stream(envelopes: DataFrame, out: str, checkpoint: str, connector: Connector = Connector()) -> None:
    """Each sensor's latest measurement, value and arrival, kept in the state store."""
    rows = validation.accepted_readings_by_row(envelopes, connector, keep=("received_at",))
    aggregated = rows.groupBy("sensor_id").agg(
        F.max(F.struct("timestamp", "batch_id", "pos", "value")).alias("_last"),
        F.max("received_at").alias("last_received_at"),
        F.count("*").alias("n_readings"),
    ).select(
        "sensor_id",
        F.col("_last.timestamp").alias("last_time"),
        F.col("_last.value").alias("last_value"),
        "last_received_at",
        "n_readings",
    )
    _aggregate_updates(aggregated, out, checkpoint)


def unmapped_sensor_stream(
    envelopes: DataFrame, registry: DataFrame, out: str, checkpoint: str, connector: Connector = Connector()
) -> None:
    """Sensors of accepted readings without a usable datastream id, with counts."""
    rows = validation.accepted_readings_by_row(envelopes, connector, keep=("received_at",))
    current = merge_registry(registry).select("sensor_id")
    unmapped = rows.join(current, "sensor_id", "left_anti")
    aggregated = unmapped.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"), F.max("received_at").alias("last_received_at")
    )
    _aggregate_updates(aggregated, out, checkpoint)


def latency_window_stream(envelopes: DataFrame, out: str, checkpoint: str) -> None:
    """Readings received and their latency per bridge and hour of arrival; nothing dropped as late."""
    valid = validation.valid_elements(envelopes, "source", "received_at")
    latency = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    aggregated = valid.groupBy("source", F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count("*").alias("n_readings"), F.avg(latency).alias("mean_latency"), F.max(latency).alias("max_latency")
    )
    _aggregate_updates(aggregated, out, checkpoint)


def dedupe_submission_stream(
    envelopes: DataFrame, out: str, checkpoint: str, connector: Connector = Connector()
) -> None:
    """Accepted readings with repeated (sensor, property, instant) dropped across micro-batches.

    The seen keys live in the streaming state store; no watermark is set, so
    no late copy slips through, and the RocksDB provider keeps the keys on
    disk when the session has not chosen another one.
    """
    keep_state_on_disk(envelopes.sparkSession)
    rows = validation.accepted_readings_by_row(envelopes, connector)
    kept = rows.dropDuplicates(["sensor_id", "observed_property", "timestamp"]).select(
        "sensor_id", "observed_property", "timestamp", "batch_id", "pos", "value", "unit"
    )

    def batch(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, out, epoch_id)

    run_until_caught_up(kept, checkpoint, batch)


GAP_ALERT_SCHEMA = (
    "sensor_id string, observed_property string, gap_start timestamp, gap_end timestamp, "
    "gap_seconds double, threshold_seconds bigint, alert_epoch bigint"
)


def gap_alert_stream(readings: DataFrame, rules: DataFrame, out: str, checkpoint: str) -> None:
    """Alerts for silences longer than the allowed interval, raised as readings land.

    A (sensor, property) series is silent when its newest instant lies further
    behind the newest instant of the whole feed than its threshold.  That
    raises one alert without a ``gap_end``; if the sensor reports again, the
    silence is reported once more with its end.  Instants older than a
    series' newest raise nothing.

    One row per series is kept in an epoch-versioned table; only the series
    of a micro-batch are put in order.
    """
    series = ["sensor_id", "observed_property"]
    thresholds = materialize(gap_thresholds(rules).withColumn("threshold_seconds", F.col("threshold_seconds").cast("long")))

    def alert(rows: DataFrame, end, seconds, epoch_id: int) -> DataFrame:
        return rows.select(
            *series,
            F.col("prev_timestamp").alias("gap_start"),
            end.cast("timestamp").alias("gap_end"),
            seconds.alias("gap_seconds"),
            "threshold_seconds",
            F.lit(epoch_id).cast("long").alias("alert_epoch"),
        )

    def batch(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        instants = materialize(df.select(*series, "timestamp").distinct())
        last = latest_snapshot(spark, f"{out}/last", before=epoch_id)
        if last is None:
            last = spark.createDataFrame([], instants.schema.add("alerted", "boolean"))
        newer = (
            instants.join(last.select(*series, F.col("timestamp").alias("_last")), series, "left")
            .filter(F.col("_last").isNull() | (F.col("timestamp") > F.col("_last")))
            .drop("_last")
        )
        touched = last.join(instants.select(*series).distinct(), series, "left_semi").drop("alerted")
        ordered = previous_values(
            newer.unionByName(touched).join(thresholds, "observed_property"), series, ["timestamp"], ["timestamp"]
        )
        seconds = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1e6)
        ended = alert(ordered.filter(seconds > F.col("threshold_seconds")), F.col("timestamp"), seconds, epoch_id)

        # A later instant ends a series' silence, so its mark goes with the older one.
        newest = (
            last.unionByName(instants.withColumn("alerted", F.lit(False)))
            .groupBy(*series)
            .agg(F.max(F.struct("timestamp", "alerted")).alias("_n"))
            .select(*series, "_n.timestamp", "_n.alerted")
        )
        newest = materialize(newest)
        feed_end = F.lit(newest.agg(F.max(F.unix_micros("timestamp"))).first()[0])
        behind = (feed_end - F.unix_micros("timestamp")) / F.lit(1e6)
        silent = (
            newest.filter(~F.col("alerted"))
            .join(thresholds, "observed_property")
            .filter(behind > F.col("threshold_seconds"))
            .withColumn("_behind", behind)
            .withColumnRenamed("timestamp", "prev_timestamp")
        )
        open_ones = materialize(alert(silent, F.lit(None), F.col("_behind"), epoch_id))
        write_epoch(ended.unionByName(open_ones), f"{out}/alerts", epoch_id)
        marked = newest.join(open_ones.select(*series, F.lit(True).alias("_new")), series, "left")
        write_epoch(
            marked.select(*series, "timestamp", (F.col("alerted") | F.coalesce("_new", F.lit(False))).alias("alerted")),
            f"{out}/last",
            epoch_id,
        )

    run_until_caught_up(readings, checkpoint, batch)
