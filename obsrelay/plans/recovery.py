"""Jobs that make good what earlier runs left open: lost ids, rejected batches, failed requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.ids import with_server_id
from obsrelay.functions.status import answered_ok, receipt_ok
from obsrelay.operators import validation
from obsrelay.operators.observations import routed_readings
from obsrelay.operators.readings import READING_COLUMNS, dedupe_readings
from obsrelay.operators.registry import merge_registry, usable
from obsrelay.operators.responses import JSON_ID_SQL
from obsrelay.plans.delivery import REHEARSAL, log_attempts, observation_log, transport_for
from obsrelay.session import materialize, prepare, run_path
from obsrelay.sinks.delivery import deliver_observations, send_observations
from obsrelay.sinks.registry_log import RegistryLog, with_log
from obsrelay.sinks.transport import Transport
from obsrelay.sources.tables import read_table


def recover_registry(spark: SparkSession, tables_dir: str, registry_log_path: str | None = None) -> DataFrame:
    """Append datastream ids that the server gave but the registry lacks, as its next version.

    A run that broke off between registering and writing its ids leaves such a
    gap; the next one would register those sensors again.  Per sensor without
    a usable id, the id of its latest successful registration counts.  With the
    same ``registry_log_path`` a second run finds nothing to do.
    """
    prepare(spark)
    responses, registry = (read_table(spark, tables_dir, name) for name in ("responses", "registry"))
    log = RegistryLog(spark, registry_log_path or run_path(spark, "registry-log"))
    known = with_log(registry, log)
    given = with_server_id(
        responses.where((F.col("kind") == "datastream") & answered_ok(F.col("status_code"))).select(
            F.col("key").alias("sensor_id"), "attempted_at", "response_id", "body", "location"
        ),
        out="datastream_id",
    )
    latest = given.where(usable(F.col("datastream_id"))).groupBy("sensor_id").agg(
        F.max_by("datastream_id", F.struct("attempted_at", "response_id")).alias("datastream_id")
    )
    lost = materialize(latest.join(merge_registry(known), "sensor_id", "left_anti"))
    if lost.isEmpty():
        return lost.withColumn("version", F.lit(None).cast("bigint"))
    return log.append(lost, after=known.agg(F.max("version")).first()[0] or 0)


def salvage_rejected_readings(
    spark: SparkSession, tables_dir: str, connector: Connector = REHEARSAL, transport: Transport | None = None
) -> DataFrame:
    """Deliver the valid readings of rejected envelopes, with one outcome each.

    Measurements that an accepted envelope holds too are left to the regular
    delivery; of copies among the rejected ones the earliest goes out.  The
    invalid elements are written with their failing fields.  Without a server
    or a registry nothing is sent and the previews are returned.
    """
    prepare(spark)
    envelopes, registry = (read_table(spark, tables_dir, name) for name in ("envelopes", "registry"))
    out = run_path(spark, "salvage")
    elements = materialize(validation.checked_elements(envelopes).where("pos is not null"))
    valid = F.size("error_fields") == 0
    elements.where(~valid).drop("shape", "n_readings").write.parquet(f"{out}/quarantine")
    rejected = elements.where(~valid).select("batch_id").distinct()
    measurement = ["sensor_id", "observed_property", "timestamp"]
    accepted = elements.join(rejected, "batch_id", "left_anti").select(*measurement)
    left = elements.where(valid).join(rejected, "batch_id", "left_semi").join(accepted, measurement, "left_anti")
    readings = validation.apply_defaults(dedupe_readings(left.select(*READING_COLUMNS)), connector)
    delivery = deliver_observations(
        readings, registry, connector, transport or transport_for(connector), receipts_path=f"{out}/receipts"
    )
    return delivery.previews if delivery.receipts is None else delivery.report()


def work_off_retry_queue(
    spark: SparkSession,
    tables_dir: str,
    connector: Connector = REHEARSAL,
    transport: Transport | None = None,
    now: dt.datetime | None = None,
    first_delay: int = 3600,
    max_attempts: int = 3,
    response_log_path: str | None = None,
) -> DataFrame:
    """Resend failed observations that are due, and show the whole queue as it stands afterwards.

    A reading whose requests have all failed is due ``first_delay`` seconds after
    the first of them, and twice as long after each further one.  After
    ``max_attempts`` it is given up.  Attempts of this run count as made at
    ``now``, by default the latest time in the response log, and are appended to
    the log at ``response_log_path``, which later runs read too.  The given-up
    readings are also written as a table.  Without a server nothing is sent.
    """
    prepare(spark)
    readings, registry, responses = (read_table(spark, tables_dir, name) for name in ("readings", "registry", "responses"))
    log = observation_log(spark, responses, response_log_path)
    at = F.lit(now).cast("timestamp") if now else F.lit(log.agg(F.max("attempted_at")).first()[0]).cast("timestamp")
    tried = log.where("kind = 'observation'").groupBy("batch_id", "pos").agg(
        F.max("attempt").alias("attempts"),
        F.max("attempted_at").alias("tried_at"),
        F.max_by("status_code", F.struct("attempted_at", "response_id")).alias("status_code"),
        F.max(receipt_ok(F.col("status_code"))).alias("arrived"),
    )

    def due_at(attempts, tried_at):
        """When the next attempt is due; null once there were enough."""
        delay = F.lit(first_delay * 1_000_000) * F.pow(F.lit(2), attempts - 1)
        return F.when(attempts < max_attempts, F.timestamp_micros((F.unix_micros(tried_at) + delay).cast("bigint")))

    queue = materialize(
        routed_readings(readings, registry, connector)
        .join(tried.where("not arrived").drop("arrived"), ["batch_id", "pos"])
        .withColumn("due_at", due_at(F.col("attempts"), F.col("tried_at")))
    )
    standing = queue.select("batch_id", "pos", "attempts", "status_code", "due_at")
    if connector.observations_endpoint is None:
        return _queue_states(standing.withColumn("sent", F.lit(False)))
    due = queue.where(F.col("due_at") <= at).withColumn("attempt", (F.col("attempts") + 1).cast("int"))
    path = run_path(spark, "receipts", "retry-queue")
    answers = send_observations(
        spark, due, connector, transport or transport_for(connector), path, key_suffix=F.col("attempt")
    ).withColumn("attempt", F.element_at(F.split("_key", ":"), -1).cast("int"))
    log_attempts(spark, answers, log, response_log_path, at)
    made = answers.select("batch_id", "pos", "attempt", F.col("status_code").alias("answer"), F.lit(True).alias("made"))
    after = standing.join(made, ["batch_id", "pos"], "left").select(
        "batch_id",
        "pos",
        F.coalesce("made", F.lit(False)).alias("sent"),
        F.coalesce("attempt", "attempts").alias("attempts"),
        F.when(F.col("made"), F.col("answer")).otherwise(F.col("status_code")).alias("status_code"),
        F.when(F.col("made"), due_at(F.col("attempt"), at)).otherwise(F.col("due_at")).alias("due_at"),
    )
    states = materialize(_queue_states(after))
    states.where("state = 'given_up'").write.parquet(run_path(spark, "given-up"))
    return states


def _queue_states(queue: DataFrame) -> DataFrame:
    delivered = F.col("sent") & receipt_ok(F.col("status_code"))
    state = F.when(delivered, "delivered").when(F.col("due_at").isNull(), "given_up").otherwise("waiting")
    return queue.select(
        "batch_id", "pos", "sent", F.col("attempts").cast("int").alias("attempts"), "status_code", state.alias("state"),
        F.when(~delivered, F.col("due_at")).alias("due_at"),
    )


# The same results stated in DuckDB SQL (tables registered as views), for the tests.
RECOVERED_IDS_SQL = f"""
WITH given AS (
  SELECT key AS sensor_id, {JSON_ID_SQL} AS datastream_id, attempted_at, response_id
  FROM responses WHERE kind = 'datastream' AND status_code NOT BETWEEN 400 AND 599)
SELECT sensor_id, arg_max(datastream_id, (attempted_at, response_id)) AS datastream_id,
       (SELECT coalesce(max(version), 0) + 1 FROM registry) AS version
FROM given
WHERE datastream_id <> '' AND sensor_id NOT IN (
  SELECT sensor_id FROM registry WHERE datastream_id IS NOT NULL AND datastream_id <> '')
GROUP BY sensor_id
"""

RETRY_QUEUE_SQL = """
WITH m AS (SELECT DISTINCT sensor_id FROM registry WHERE datastream_id IS NOT NULL AND datastream_id <> ''),
r AS (SELECT DISTINCT batch_id, pos FROM readings JOIN m USING (sensor_id)),
n AS (SELECT max(attempted_at) AS now FROM responses),
t AS (SELECT batch_id, pos, max(attempt) AS a, max(attempted_at) AS t,
             first(status_code ORDER BY attempted_at DESC, response_id DESC) AS last_status
      FROM responses WHERE kind = 'observation' GROUP BY batch_id, pos
      HAVING NOT bool_or(coalesce(status_code NOT BETWEEN 400 AND 599, false))),
q AS (SELECT *, a < 3 AND t + to_seconds(3600 * 2 ** (a - 1)) <= now AS sent,
             right(md5('observation:' || batch_id || ':' || pos || ':' || (a + 1)), 1) <> 'f' AS arrives
      FROM t JOIN r USING (batch_id, pos), n),
s AS (SELECT *, sent AND arrives AS delivered, CASE WHEN sent THEN a + 1 ELSE a END AS attempts,
             CASE WHEN sent THEN now ELSE t END AS tried_at FROM q)
SELECT batch_id, pos, sent, attempts::INTEGER AS attempts,
       CASE WHEN delivered THEN 201 WHEN sent THEN 500 ELSE last_status END AS status_code,
       CASE WHEN delivered THEN 'delivered' WHEN attempts >= 3 THEN 'given_up' ELSE 'waiting' END AS state,
       CASE WHEN NOT delivered AND attempts < 3 THEN tried_at + to_seconds(3600 * 2 ** (attempts - 1)) END AS due_at
FROM s
"""
