"""Stream jobs over a deployment folder: run until caught up, then return the result.

Each job reads its table as a file stream, so files that land later are
picked up by the next run from the same checkpoint.  ``out`` and
``checkpoint`` default to a fresh folder under the shared checkpoint folder;
pass fixed ones to resume a job after a stop.  ``files_per_trigger`` bounds
how many newly landed files one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsrelay.config import Connector
from obsrelay.plans.delivery import REHEARSAL, transport_for
from obsrelay.plans.ingest import preview_envelopes
from obsrelay.session import prepare, run_path
from obsrelay.sinks.transport import Transport
from obsrelay.sources.tables import read_table, stream_table
from obsrelay.streaming import holding, jobs
from obsrelay.streaming.common import latest_snapshot, read_epochs


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_path(spark, "streams", name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _written(spark: SparkSession, out: str, schema: str | StructType) -> DataFrame:
    """All rows that a stream has written, or none of this schema."""
    rows = read_epochs(spark, out)
    return spark.createDataFrame([], schema) if rows is None else rows.drop("epoch")


def stream_preview(
    spark: SparkSession, tables_dir: str, connector: Connector = Connector(), out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Preview documents for envelopes as they land."""
    prepare(spark)
    out, checkpoint = _paths(spark, "preview", out, checkpoint)
    jobs.preview_stream(stream_table(spark, tables_dir, "envelopes", files_per_trigger), out, checkpoint, connector)
    nothing = preview_envelopes(read_table(spark, tables_dir, "envelopes").limit(0), connector)
    return _written(spark, out, nothing.schema)


def stream_forward(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate, quarantine and deliver envelopes as they land; one outcome per reading."""
    prepare(spark)
    out, checkpoint = _paths(spark, "forward", out, checkpoint)
    jobs.forward_stream(
        stream_table(spark, tables_dir, "envelopes", files_per_trigger),
        lambda: read_table(spark, tables_dir, "registry"),
        connector,
        transport or transport_for(connector),
        out,
        checkpoint,
    )
    return jobs.read_report(spark, out)


def stream_hold_and_forward(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Forward envelopes as they land; hold readings until the registry, read as a stream too, knows their sensor."""
    prepare(spark)
    out, checkpoint = _paths(spark, "hold-and-forward", out, checkpoint)
    holding.hold_and_forward_stream(
        stream_table(spark, tables_dir, "envelopes", files_per_trigger),
        stream_table(spark, tables_dir, "registry", files_per_trigger),
        connector,
        transport or transport_for(connector),
        out,
        checkpoint,
    )
    return holding.read_outcomes(spark, out)


def stream_deliver_readings(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Deliver typed readings as they land, never twice for one (batch_id, pos)."""
    prepare(spark)
    out, checkpoint = _paths(spark, "deliver", out, checkpoint)
    jobs.deliver_stream(
        stream_table(spark, tables_dir, "readings", files_per_trigger),
        read_table(spark, tables_dir, "registry"),
        connector,
        transport or transport_for(connector),
        out,
        checkpoint,
    )
    return jobs.read_report(spark, out)


def stream_validation_errors(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of validation failures per field."""
    prepare(spark)
    out, checkpoint = _paths(spark, "validation-errors", out, checkpoint)
    jobs.validation_error_stream(stream_table(spark, tables_dir, "envelopes", files_per_trigger), out, checkpoint)
    snapshot = latest_snapshot(spark, out)
    return snapshot if snapshot is not None else spark.createDataFrame([], "field string, n_elements bigint, n_envelopes bigint")


def stream_success_rate_windows(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly delivery success rates from the growing response log."""
    prepare(spark)
    out, checkpoint = _paths(spark, "success-rate", out, checkpoint)
    jobs.success_rate_stream(stream_table(spark, tables_dir, "responses", files_per_trigger), out, checkpoint)
    return jobs.read_success_rates(spark, out)


def stream_registry_updates(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The current registry map, kept up to date as registration runs append."""
    prepare(spark)
    out, checkpoint = _paths(spark, "registry", out, checkpoint)
    jobs.registry_stream(stream_table(spark, tables_dir, "registry", files_per_trigger), out, checkpoint)
    snapshot = latest_snapshot(spark, out)
    return snapshot if snapshot is not None else spark.createDataFrame([], "sensor_id string, datastream_id string, version bigint")


def stream_sensor_last_seen(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor's latest measurement and arrival."""
    prepare(spark)
    out, checkpoint = _paths(spark, "last-seen", out, checkpoint)
    jobs.last_seen_stream(stream_table(spark, tables_dir, "envelopes", files_per_trigger), out, checkpoint)
    return jobs.read_updates(
        spark, out, ["sensor_id"],
        "sensor_id string, last_time timestamp, last_value double, last_received_at timestamp, n_readings bigint",
    )


def stream_unmapped_sensors(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Sensors sending accepted readings that cannot be routed."""
    prepare(spark)
    out, checkpoint = _paths(spark, "unmapped", out, checkpoint)
    jobs.unmapped_sensor_stream(
        stream_table(spark, tables_dir, "envelopes", files_per_trigger), read_table(spark, tables_dir, "registry"), out, checkpoint
    )
    return jobs.read_updates(spark, out, ["sensor_id"], "sensor_id string, n_readings bigint, last_received_at timestamp")


def stream_ingest_latency_windows(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per bridge and arrival hour: readings received and their latency."""
    prepare(spark)
    out, checkpoint = _paths(spark, "latency", out, checkpoint)
    jobs.latency_window_stream(stream_table(spark, tables_dir, "envelopes", files_per_trigger), out, checkpoint)
    return jobs.read_updates(
        spark, out, ["source", "window_start"],
        "source string, window_start timestamp, n_readings bigint, mean_latency double, max_latency double",
    )


def stream_dedupe_submissions(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Accepted readings with repeated submissions of a measurement dropped."""
    prepare(spark)
    out, checkpoint = _paths(spark, "dedupe", out, checkpoint)
    jobs.dedupe_submission_stream(stream_table(spark, tables_dir, "envelopes", files_per_trigger), out, checkpoint)
    return _written(
        spark, out,
        "sensor_id string, observed_property string, timestamp timestamp, batch_id bigint, pos int, value double, unit string",
    )


def stream_gap_alerts(spark: SparkSession, tables_dir: str, out: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Silence alerts raised as readings land."""
    prepare(spark)
    out, checkpoint = _paths(spark, "gap-alerts", out, checkpoint)
    jobs.gap_alert_stream(
        stream_table(spark, tables_dir, "readings", files_per_trigger), read_table(spark, tables_dir, "sensor_rules"), out, checkpoint
    )
    return _written(spark, f"{out}/alerts", jobs.GAP_ALERT_SCHEMA)
