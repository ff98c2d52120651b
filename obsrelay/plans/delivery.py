"""Delivery jobs: send observations, replay, retry, and forward raw envelopes.

Jobs send to ``connector.base_url``.  By default they target the rehearsal
server ``https://rehearsal.invalid/v1.1``: the ``.invalid`` domain never
resolves, and requests to it are answered by the offline
:class:`~obsrelay.sinks.transport.DigestTransport`, so a full run can be
rehearsed and checked without any server.  Any other URL goes over HTTP.
"""

from __future__ import annotations

import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.status import answered_ok, first_chars, receipt_ok
from obsrelay.operators import validation
from obsrelay.operators.observations import observation_previews, routed_readings, with_datastreams
from obsrelay.operators.readings import distinct_readings
from obsrelay.session import materialize, prepare, run_path
from obsrelay.sinks.delivery import Delivery, by_arrival, deliver_observations as deliver, receipts_of, send_observations
from obsrelay.sinks.requests import append_rows
from obsrelay.sinks.transport import DigestTransport, HttpTransport, Transport
from obsrelay.sources.tables import read_table
from obsrelay.streaming.common import path_exists

REHEARSAL = Connector(base_url="https://rehearsal.invalid/v1.1")
RESPONSE_LOG_COLUMNS = (
    "response_id",
    "kind",
    "key",
    "batch_id",
    "pos",
    "sensor_id",
    "datastream_id",
    "attempt",
    "attempted_at",
    "status_code",
    "location",
    "body",
    "error",
)


def transport_for(connector: Connector, token: str | None = None) -> Transport:
    """The offline transport for a ``.invalid`` server, HTTP for any other."""
    host = urllib.parse.urlsplit(connector.server_root or "").hostname or ""
    if host.endswith(".invalid"):
        return DigestTransport()
    return HttpTransport(token=token)


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def _delivery(spark, tables_dir, connector, transport) -> Delivery:
    readings, registry = _load(spark, tables_dir, "readings", "registry")
    return deliver(readings, registry, connector, transport or transport_for(connector))


def deliver_observations(
    spark: SparkSession, tables_dir: str, connector: Connector = REHEARSAL, transport: Transport | None = None
) -> DataFrame:
    """Receipts of sending one observation per routed reading; none in a dry run."""
    delivery = _delivery(spark, tables_dir, connector, transport)
    if delivery.receipts is None:
        return spark.createDataFrame([], receipt_schema())
    return delivery.receipts


def receipt_schema() -> str:
    return "batch_id bigint, pos int, sensor_id string, datastream_id string, status_code int, ok boolean, body string"


def delivery_report(
    spark: SparkSession, tables_dir: str, connector: Connector = REHEARSAL, transport: Transport | None = None
) -> DataFrame:
    """One outcome per reading: its receipt, or the standard unmapped message."""
    return _delivery(spark, tables_dir, connector, transport).report()


def delivery_summary(
    spark: SparkSession, tables_dir: str, connector: Connector = REHEARSAL, transport: Transport | None = None
) -> DataFrame:
    """Per batch: answered requests, successes, failures and unmapped readings."""
    return _delivery(spark, tables_dir, connector, transport).summary()


def deliver_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver to the server named by ``spark.obsrelay.server.url`` and report the answers.

    The bearer token, if any, comes from ``spark.obsrelay.server.token``.
    Without a server URL nothing is sent and the observation previews are
    returned instead.
    """
    url = spark.conf.get("spark.obsrelay.server.url", "") or None
    token = spark.conf.get("spark.obsrelay.server.token", "") or None
    connector = Connector(base_url=url)
    delivery = _delivery(spark, tables_dir, connector, transport_for(connector, token) if url else None)
    if delivery.receipts is None:
        return delivery.previews
    return delivery.report()


def log_attempts(spark: SparkSession, answers: DataFrame, log: DataFrame, log_path: str | None, at=None) -> None:
    """Append answers, numbered by ``attempt``, to the response log with fresh, increasing response ids.

    ``at`` is when the requests count as made, by default now.
    """
    rows = answers.select(
        (F.lit(next_response_id(log)) + F.monotonically_increasing_id()).alias("response_id"),
        F.lit("observation").alias("kind"),
        F.col("_key").alias("key"),
        "batch_id",
        "pos",
        "sensor_id",
        "datastream_id",
        "attempt",
        (F.current_timestamp() if at is None else at).alias("attempted_at"),
        "status_code",
        "location",
        F.col("response").alias("body"),
        "error",
    )
    append_rows(rows.select(*RESPONSE_LOG_COLUMNS), log_path or run_path(spark, "response-log"))


def observation_log(spark: SparkSession, responses: DataFrame, log_path: str | None) -> DataFrame:
    """Landed responses together with what earlier replays appended to the log, without the texts of the answers.

    The rows are written once, as a job appends to the log that it has read.
    """
    facts = [name for name in RESPONSE_LOG_COLUMNS if name not in ("key", "sensor_id", "location", "body", "error")]
    responses = responses.select(*facts)
    if log_path and path_exists(spark, log_path):
        responses = responses.unionByName(spark.read.parquet(log_path).select(*facts))
    return materialize(responses)


def _tried(log: DataFrame) -> DataFrame:
    """Per observation in the log: whether it ever arrived, and the number of its next attempt."""
    return log.filter(F.col("kind") == "observation").groupBy("batch_id", "pos").agg(
        F.coalesce(F.max(answered_ok(F.col("status_code"))), F.lit(False)).alias("_ever_ok"),
        (F.coalesce(F.max("attempt"), F.lit(0)) + 1).cast("int").alias("attempt"),
    )


def next_response_id(log: DataFrame) -> int:
    return (log.agg(F.max("response_id")).first()[0] or 0) + 1


def resume_delivery(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    response_log_path: str | None = None,
) -> DataFrame:
    """Send the routable readings without a successful receipt yet, once each.

    Receipts are appended to the log at ``response_log_path``, which later runs
    read too, so they send only what is still missing.  Without a server
    nothing is sent and the pending observations' previews are returned.
    """
    readings, registry, responses = _load(spark, tables_dir, "readings", "registry", "responses")
    log = observation_log(spark, responses, response_log_path)
    # One shuffle serves both the removal of copies and the join; what has arrived is not moved again.
    missing = (
        distinct_readings(readings.repartition("batch_id", "pos"))
        .join(_tried(log), ["batch_id", "pos"], "left")
        .filter(~F.coalesce("_ever_ok", F.lit(False)))
        .drop("_ever_ok")
        .withColumn("attempt", F.coalesce("attempt", F.lit(1)))
    )
    pending = with_datastreams(missing, registry, connector)
    if connector.observations_endpoint is None:
        return observation_previews(pending, connector)
    path = run_path(spark, "receipts", "resume")
    answers = send_observations(
        spark, by_arrival(pending), connector, transport or transport_for(connector), path, carry=("attempt",)
    )
    log_attempts(spark, answers, log, response_log_path)
    return receipts_of(answers)


def retry_failed_deliveries(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    response_log_path: str | None = None,
) -> DataFrame:
    """Resend, once each, observations that were tried but never succeeded.

    Reads and appends to the log at ``response_log_path`` as
    :func:`resume_delivery` does.  Without a server nothing is sent and the
    failed observations' previews are returned.
    """
    readings, registry, responses = _load(spark, tables_dir, "readings", "registry", "responses")
    log = observation_log(spark, responses, response_log_path)
    failed = _tried(log).filter(~F.col("_ever_ok")).drop("_ever_ok")
    pending = routed_readings(readings, registry, connector).join(failed, ["batch_id", "pos"], "inner")
    if connector.observations_endpoint is None:
        return observation_previews(pending, connector)
    path = run_path(spark, "receipts", "retry")
    answers = send_observations(
        spark, by_arrival(pending), connector, transport or transport_for(connector), path,
        key_suffix=F.col("attempt"),
    )
    attempts = answers.withColumn("attempt", F.element_at(F.split("_key", ":"), -1).cast("int"))
    log_attempts(spark, attempts, log, response_log_path)
    return attempts.select(
        "batch_id",
        "pos",
        "attempt",
        "datastream_id",
        "status_code",
        receipt_ok(F.col("status_code")).alias("ok"),
        first_chars(F.col("response")).alias("body"),
    )


def consolidate_datastreams(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    response_log_path: str | None = None,
) -> DataFrame:
    """Resend observations that stand only in a former datastream of their sensor to its current one.

    Reads and appends to the log at ``response_log_path`` as
    :func:`resume_delivery` does, so a second run sends only what failed in
    the first.  Nothing is deleted from the server.  Without a server nothing
    is sent and the previews of the observations to move are returned.
    """
    readings, registry, responses = _load(spark, tables_dir, "readings", "registry", "responses")
    log = observation_log(spark, responses, response_log_path)
    stored = answered_ok(F.col("status_code")) & F.col("datastream_id").isNotNull()
    held = log.filter(F.col("kind") == "observation").groupBy("batch_id", "pos").agg(
        F.collect_set(F.when(stored, F.col("datastream_id"))).alias("_held"),
        F.max(F.when(stored, F.struct("attempted_at", "response_id", "datastream_id"))).alias("_last"),
        (F.max("attempt") + 1).cast("int").alias("attempt"),
    )
    pending = (
        routed_readings(readings, registry, connector)
        .join(held.filter(F.size("_held") > 0), ["batch_id", "pos"])
        .filter(~F.array_contains("_held", F.col("datastream_id")))
        .withColumn("former_id", F.col("_last.datastream_id"))
        .drop("_held", "_last")
    )
    if connector.observations_endpoint is None:
        return observation_previews(pending.drop("former_id", "attempt"), connector)
    answers = send_observations(
        spark, by_arrival(pending), connector, transport or transport_for(connector),
        run_path(spark, "receipts", "consolidate"), key_suffix=F.col("attempt"), carry=("attempt", "former_id"),
    )
    log_attempts(spark, answers, log, response_log_path)
    return answers.select(
        "batch_id",
        "pos",
        "sensor_id",
        "former_id",
        "datastream_id",
        "attempt",
        "status_code",
        receipt_ok(F.col("status_code")).alias("ok"),
        first_chars(F.col("response")).alias("body"),
    )


def retry_until_delivered(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Deliver in rounds, resending only failures, until all succeed or attempts run out.

    Each round is one Spark job over the readings still failing; its receipts
    are written before the next round reads them, so lineage stays one round
    deep and no request is repeated by a recomputation.  Without a server
    nothing is sent and the previews are returned.
    """
    readings, registry = _load(spark, tables_dir, "readings", "registry")
    sender = transport or transport_for(connector)
    base = run_path(spark, "receipts", "rounds")
    pending = routed_readings(readings, registry, connector)
    if connector.observations_endpoint is None:
        return observation_previews(pending, connector)
    pending = by_arrival(pending)
    rounds = []
    for attempt in range(1, max_attempts + 1):
        suffix = None if attempt == 1 else F.lit(attempt)
        answers = send_observations(
            spark, pending, connector, sender, f"{base}/attempt={attempt}", key_suffix=suffix
        )
        rounds.append(answers.select("batch_id", "pos", "datastream_id", "status_code", F.lit(attempt).alias("attempt")))
        failed = answers.filter(~receipt_ok(F.col("status_code"))).select("batch_id", "pos")
        if attempt == max_attempts or failed.isEmpty():
            break
        pending = by_arrival(pending.join(failed, ["batch_id", "pos"], "left_semi"))
    every = rounds[0]
    for more in rounds[1:]:
        every = every.unionByName(more)
    last = every.groupBy("batch_id", "pos").agg(F.max(F.struct("attempt", "status_code", "datastream_id")).alias("_l"))
    return last.select(
        "batch_id",
        "pos",
        F.col("_l.datastream_id").alias("datastream_id"),
        F.col("_l.attempt").cast("int").alias("attempts"),
        F.col("_l.status_code").alias("status_code"),
        receipt_ok(F.col("_l.status_code")).alias("ok"),
    )


def landed_readings(
    envelopes: DataFrame, connector: Connector, out_path: str, on_invalid: str = "envelope"
) -> DataFrame:
    """Validate envelopes once, write checked elements and quarantine, return accepted readings.

    The checked elements are written as a table, so the verdicts, the
    quarantine and the accepted readings all read one validation pass.
    """
    spark = envelopes.sparkSession
    validation.checked_elements(envelopes).write.mode("overwrite").parquet(f"{out_path}/checked")
    checked = spark.read.parquet(f"{out_path}/checked")
    verdicts = validation.envelope_verdicts(checked)
    validation.rejects_with_bodies(verdicts, envelopes).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    rows = validation.accepted_rows(checked, verdicts, on_invalid).select("batch_id", "pos", *validation.READING_FIELDS)
    return validation.apply_defaults(rows, connector)


def forward_envelopes(
    envelopes: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    out_path: str,
    on_invalid: str = "envelope",
) -> Delivery:
    """Validate envelopes, quarantine rejects, deliver accepted readings, write a summary."""
    rows = landed_readings(envelopes, connector, out_path, on_invalid)
    delivery = deliver(rows, registry, connector, transport, receipts_path=f"{out_path}/receipts")
    if delivery.receipts is not None:
        delivery.summary().write.mode("errorifexists").parquet(f"{out_path}/summary")
    return delivery


def ingest_and_forward(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    on_invalid: str = "envelope",
) -> DataFrame:
    """Validate raw envelopes and deliver every accepted reading; one outcome per reading.

    ``on_invalid='row'`` delivers the valid readings of an envelope that also
    holds invalid ones instead of rejecting it whole.
    """
    envelopes, registry = _load(spark, tables_dir, "envelopes", "registry")
    out = run_path(spark, "forward")
    delivery = forward_envelopes(
        envelopes, registry, connector, transport or transport_for(connector), out, on_invalid
    )
    if delivery.receipts is None:
        return delivery.previews
    return delivery.report()
