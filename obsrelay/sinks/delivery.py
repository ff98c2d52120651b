"""Delivering observations: route, shape, send, keep receipts, report.

:func:`deliver_observations` is the sink behind every delivery job.  It
routes typed readings through the registry, sends one observation body per
routed reading, writes the receipts once and returns a :class:`Delivery`
whose report lists exactly one outcome per reading: the receipt of a sent
reading or the standard message of an unmapped one.

Dry runs send nothing: without a server, or when the registry holds no rows
at all, the delivery carries the previews instead of receipts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.status import first_chars, receipt_ok
from obsrelay.operators.observations import observation_previews, observation_rows
from obsrelay.operators.readings import distinct_by_arrival, with_defaults
from obsrelay.operators.registry import lookup_join, merge_registry
from obsrelay.session import materialize, run_path
from obsrelay.sinks.requests import send_requests
from obsrelay.sinks.transport import Transport

# Requests sorted at once.  Even if a single sensor made all of them, its task would hold about 2 GB.
ROWS_AT_ONCE = 8_000_000
RECEIPT_COLUMNS = ("batch_id", "pos", "sensor_id", "datastream_id", "status_code", "ok", "body")


@dataclass
class Delivery:
    mode: str
    endpoint: str | None
    receipts: DataFrame | None
    unmapped: DataFrame | None
    previews: DataFrame | None

    def report(self) -> DataFrame:
        """One outcome per reading; export ordered by (batch_id, pos)."""
        if self.receipts is None:
            raise ValueError("a dry run has no report; use previews")
        sent = self.receipts.select(*RECEIPT_COLUMNS, F.lit(None).cast("string").alias("message"))
        unmapped = self.unmapped.select(
            "batch_id",
            "pos",
            "sensor_id",
            F.lit(None).cast("string").alias("datastream_id"),
            F.lit(None).cast("int").alias("status_code"),
            "ok",
            F.lit(None).cast("string").alias("body"),
            "message",
        )
        return sent.unionByName(unmapped)

    def summary(self) -> DataFrame:
        """Per batch: requests answered (errors included), successes, failures, unmapped."""
        report = self.report()
        sent = F.col("message").isNull()
        return report.groupBy("batch_id").agg(
            F.lit(self.mode).alias("mode"),
            F.lit(self.endpoint).cast("string").alias("endpoint"),
            F.count_if(sent & F.col("status_code").isNotNull()).alias("sent"),
            F.count_if(sent & F.col("ok")).alias("ok_count"),
            F.count_if(sent & F.col("status_code").isNotNull() & ~F.col("ok")).alias("failed_count"),
            F.count_if(~sent).alias("unmapped_count"),
        )


def by_arrival(readings: DataFrame) -> DataFrame:
    """Readings written as a table whose files are sorted by batch, so that a portion reads its own batches only."""
    return materialize(readings.sortWithinPartitions("batch_id"))


def observation_requests(routed: DataFrame, endpoint: str, key_suffix=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Request rows for routed readings: key '{batch_id}:{pos}', optionally ':{attempt}'."""
    key = F.concat_ws(":", F.col("batch_id").cast("string"), F.col("pos").cast("string"))
    if key_suffix is not None:
        key = F.concat(key, F.lit(":"), key_suffix.cast("string"))
    obs = observation_rows(routed.withColumn("_key", key), "_key", *carry)
    return obs.select(
        "batch_id",
        "pos",
        "sensor_id",
        "datastream_id",
        *carry,
        F.lit(endpoint).alias("_url"),
        F.lit("observation").alias("_kind"),
        "_key",
        F.col("body").alias("_body"),
    )


def receipts_of(answers: DataFrame) -> DataFrame:
    return answers.select(
        "batch_id",
        "pos",
        "sensor_id",
        "datastream_id",
        "status_code",
        receipt_ok(F.col("status_code")).alias("ok"),
        first_chars(F.col("response")).alias("body"),
    )


def send_observations(
    spark: SparkSession,
    routed: DataFrame,
    connector: Connector,
    transport: Transport,
    receipts_path: str,
    key_suffix=None,
    tasks: int | None = None,
    strict_order: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Send routed readings without a receipt under ``receipts_path`` yet; return all receipts there, one per request.

    ``routed`` is a written table, best one of :func:`by_arrival`.  The
    receipts hold its columns ``carry`` too.
    """

    def shape(rows: DataFrame) -> DataFrame:
        return observation_requests(rows, connector.observations_endpoint, key_suffix, carry)

    order = ["sensor_id", "batch_id", "pos"]
    return send_requests(routed, transport, order, receipts_path, connector, tasks, strict_order, shape, ROWS_AT_ONCE)


def deliver_observations(
    readings: DataFrame,
    registry: DataFrame,
    connector: Connector,
    transport: Transport,
    receipts_path: str | None = None,
    tasks: int | None = None,
    strict_order: bool = True,
    preview_if_unregistered: bool = True,
) -> Delivery:
    """Send one observation per routed reading and keep a receipt per request.

    ``tasks`` times the connector's ``in_flight`` bounds the requests open at once; each
    sensor's readings go out in order unless ``strict_order`` is off (see
    :func:`obsrelay.sinks.requests.send_requests`).  A run that broke off is
    continued by another with the same ``receipts_path``.  With
    ``preview_if_unregistered`` off, an empty registry makes every reading
    unmapped instead of giving previews.
    """
    spark = readings.sparkSession
    endpoint = connector.observations_endpoint
    if endpoint is None or (preview_if_unregistered and registry.isEmpty()):
        mode = "preview" if endpoint is None else "live"
        return Delivery(mode, endpoint, None, None, observation_previews(readings, connector))
    # Route every reading once and keep the result: the send stage and the
    # report read the same rows, and a re-run send task sees identical input.
    current = merge_registry(registry).select("sensor_id", "datastream_id")
    rows = with_defaults(distinct_by_arrival(readings), connector)
    looked_up = by_arrival(lookup_join(rows, current, "sensor_id", "left"))
    routed = looked_up.filter(F.col("datastream_id").isNotNull())
    path = receipts_path or run_path(spark, "receipts", "observations")
    answers = send_observations(spark, routed, connector, transport, path, None, tasks, strict_order)
    unmapped = looked_up.filter(F.col("datastream_id").isNull()).select(
        "batch_id", "pos", "sensor_id", F.lit(False).alias("ok"), F.lit(connector.unmapped_message).alias("message")
    )
    return Delivery("live", endpoint, receipts_of(answers), unmapped, None)


# Delivery through the offline digest server at the rehearsal URL, stated in
# DuckDB SQL from the digest rules, for the tests.
_SENT_SQL = """
WITH m AS (
  SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id FROM registry
  WHERE datastream_id IS NOT NULL AND datastream_id <> '' GROUP BY sensor_id),
r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings),
s AS (SELECT r.*, m.datastream_id, md5('observation:' || batch_id || ':' || pos) AS h FROM r JOIN m USING (sensor_id))
SELECT batch_id, pos, sensor_id, datastream_id,
       CASE WHEN right(h, 1) = 'f' THEN 500 ELSE 201 END AS status_code,
       right(h, 1) <> 'f' AS ok,
       CASE WHEN right(h, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7') THEN '{"@iot.id":"' || left(h, 16) || '"}'
            WHEN right(h, 1) IN ('8', '9') THEN '{"id":"' || left(h, 16) || '"}'
            WHEN right(h, 1) = 'f' THEN repeat('x', 500)
            ELSE '' END AS body
FROM s
"""

DELIVERED_RECEIPTS_SQL = _SENT_SQL

DELIVERY_REPORT_SQL = f"""
WITH sent AS ({_SENT_SQL}),
m AS (SELECT DISTINCT sensor_id FROM registry WHERE datastream_id IS NOT NULL AND datastream_id <> ''),
r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings)
SELECT *, NULL::VARCHAR AS message FROM sent
UNION ALL
SELECT batch_id, pos, sensor_id, NULL::VARCHAR, NULL::INTEGER, false, NULL::VARCHAR,
       'No datastream mapping available for this sensor.'
FROM r WHERE sensor_id NOT IN (SELECT sensor_id FROM m)
"""

DELIVERY_SUMMARY_SQL = f"""
WITH rep AS ({DELIVERY_REPORT_SQL})
SELECT batch_id, 'live' AS mode, 'https://rehearsal.invalid/v1.1/Observations' AS endpoint,
       count(status_code) AS sent, count(*) FILTER (WHERE message IS NULL AND ok) AS ok_count,
       count(*) FILTER (WHERE status_code IS NOT NULL AND NOT ok) AS failed_count,
       count(*) FILTER (WHERE message IS NOT NULL) AS unmapped_count
FROM rep GROUP BY batch_id
"""

RETRY_UNTIL_DELIVERED_SQL = """
WITH m AS (
  SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id FROM registry
  WHERE datastream_id IS NOT NULL AND datastream_id <> '' GROUP BY sensor_id),
r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings),
s AS (SELECT r.batch_id, r.pos, m.datastream_id,
             right(md5('observation:' || batch_id || ':' || pos), 1) <> 'f' AS ok1,
             right(md5('observation:' || batch_id || ':' || pos || ':2'), 1) <> 'f' AS ok2,
             right(md5('observation:' || batch_id || ':' || pos || ':3'), 1) <> 'f' AS ok3
      FROM r JOIN m USING (sensor_id))
SELECT batch_id, pos, datastream_id,
       CASE WHEN ok1 THEN 1 WHEN ok2 THEN 2 ELSE 3 END AS attempts,
       CASE WHEN ok1 OR ok2 OR ok3 THEN 201 ELSE 500 END AS status_code,
       ok1 OR ok2 OR ok3 AS ok
FROM s
"""

CONSOLIDATED_RECEIPTS_SQL = """
WITH m AS (
  SELECT sensor_id, arg_max(datastream_id, version) AS datastream_id FROM registry
  WHERE datastream_id IS NOT NULL AND datastream_id <> '' GROUP BY sensor_id),
r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings),
o AS (SELECT * FROM responses WHERE kind = 'observation'),
k AS (SELECT * FROM o WHERE status_code NOT BETWEEN 400 AND 599 AND datastream_id IS NOT NULL),
f AS (SELECT batch_id, pos, datastream_id AS former_id FROM k
      QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY attempted_at DESC, response_id DESC) = 1),
n AS (SELECT batch_id, pos, max(attempt) + 1 AS attempt FROM o GROUP BY batch_id, pos),
s AS (SELECT *, md5('observation:' || batch_id || ':' || pos || ':' || attempt) AS h
      FROM r JOIN m USING (sensor_id) JOIN f USING (batch_id, pos) JOIN n USING (batch_id, pos)
      WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.batch_id = r.batch_id AND k.pos = r.pos AND k.datastream_id = m.datastream_id))
SELECT batch_id, pos, sensor_id, former_id, datastream_id, attempt,
       CASE WHEN right(h, 1) = 'f' THEN 500 ELSE 201 END AS status_code,
       right(h, 1) <> 'f' AS ok,
       CASE WHEN right(h, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7') THEN '{"@iot.id":"' || left(h, 16) || '"}'
            WHEN right(h, 1) IN ('8', '9') THEN '{"id":"' || left(h, 16) || '"}'
            WHEN right(h, 1) = 'f' THEN repeat('x', 500)
            ELSE '' END AS body
FROM s
"""
