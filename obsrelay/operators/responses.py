"""The response log: one row per request the server answered or that failed in transport.

Rows may be logged twice (same ``response_id``); every report keeps one.
Success means an answer with a status outside 400-599; a null status is a
transport failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.ids import with_server_id
from obsrelay.functions.status import answered_ok, first_chars, is_error_status
from obsrelay.operators.observations import LOCAL_MICROS_SQL, PHENOMENON_TIME_SQL, preview_payload
from obsrelay.operators.readings import distinct_readings, with_defaults

ENTITY_KINDS = ("thing", "sensor", "observed_property", "datastream")


def distinct_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_id"])


def resolve_entity_ids(responses: DataFrame) -> DataFrame:
    """The server id each response gave: JSON body first, Location header second."""
    rows = distinct_responses(responses).select("response_id", "kind", "key", "body", "location")
    return with_server_id(rows).select("response_id", "kind", "key", "id")


def entity_id_maps(responses: DataFrame) -> DataFrame:
    """Per (kind, key) the id from its latest response, even when that id is null."""
    rows = distinct_responses(responses.filter(F.col("kind").isin(*ENTITY_KINDS)))
    resolved = with_server_id(rows.select("kind", "key", "attempted_at", "response_id", "body", "location"))
    return (
        resolved.groupBy("kind", "key")
        .agg(F.max(F.struct("attempted_at", "response_id", "id")).alias("_last"))
        .select("kind", "key", F.col("_last.id").alias("id"), F.col("_last.response_id").alias("response_id"))
    )


def shape_receipts(responses: DataFrame) -> DataFrame:
    """Observation and datastream responses as receipts."""
    rows = with_server_id(
        distinct_responses(responses.filter(F.col("kind").isin("observation", "datastream"))), out="_resolved"
    )
    datastream = F.when(F.col("kind") == "datastream", F.col("_resolved")).otherwise(F.col("datastream_id"))
    return rows.select(
        "response_id",
        "kind",
        "sensor_id",
        datastream.alias("datastream_id"),
        "status_code",
        answered_ok(F.col("status_code")).alias("ok"),
        first_chars(F.col("body")).alias("body"),
        "error",
    )


def latest_response_per_key(responses: DataFrame) -> DataFrame:
    """Per (kind, key): the latest attempt's outcome, attempts made and whether any succeeded."""
    rows = distinct_responses(responses)
    return (
        rows.groupBy("kind", "key")
        .agg(
            F.max(F.struct("attempted_at", "response_id", "attempt", "status_code")).alias("_last"),
            F.count("*").alias("attempts"),
            F.max(answered_ok(F.col("status_code"))).alias("ever_ok"),
        )
        .select(
            "kind",
            "key",
            F.col("_last.response_id").alias("response_id"),
            F.col("_last.attempt").alias("attempt"),
            F.col("_last.status_code").alias("status_code"),
            answered_ok(F.col("_last.status_code")).alias("ok"),
            "attempts",
            F.coalesce(F.col("ever_ok"), F.lit(False)).alias("ever_ok"),
        )
    )


def observation_outcomes(responses: DataFrame) -> DataFrame:
    """Per observed reading (batch_id, pos): attempts logged and whether one succeeded."""
    rows = distinct_responses(responses.filter(F.col("kind") == "observation"))
    return rows.groupBy("batch_id", "pos").agg(
        F.count("*").alias("attempts"),
        F.max(answered_ok(F.col("status_code"))).alias("delivered"),
        F.max("attempt").alias("last_attempt"),
    )


def delivery_coverage(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Every reading as delivered, tried and failed, or never sent."""
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id"))
    joined = rows.join(observation_outcomes(responses), ["batch_id", "pos"], "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("delivered"), F.lit("delivered"))
        .when(attempts > 0, F.lit("failed"))
        .otherwise(F.lit("never_sent"))
    )
    return joined.select("batch_id", "pos", "sensor_id", attempts.alias("attempts"), state.alias("state"))


def published_observations(readings: DataFrame, responses: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """The observations that the server holds, with the ids it gave them.

    One row per reading with a successful response; the latest of these names
    the datastream and the observation (either may be null).  The ids are
    read from that one response only.
    """
    accepted = responses.filter((F.col("kind") == "observation") & answered_ok(F.col("status_code")))
    latest = (
        accepted.groupBy("batch_id", "pos")
        .agg(F.max(F.struct("attempted_at", "response_id", "datastream_id", "body", "location")).alias("_last"))
        .select("batch_id", "pos", "_last.datastream_id", "_last.body", "_last.location")
    )
    rows = with_defaults(distinct_readings(readings), connector).select(
        "batch_id", "pos", F.to_date("timestamp").alias("day"), preview_payload().alias("p")
    )
    return rows.join(with_server_id(latest, out="observation_id"), ["batch_id", "pos"]).select(
        "batch_id", "pos", "day", "datastream_id", "observation_id", "p.*"
    )


def delivery_failures_by_status(responses: DataFrame) -> DataFrame:
    """Failed requests per (kind, status), with how many of their keys later succeeded."""
    rows = distinct_responses(responses)
    failed = ~answered_ok(F.col("status_code"))
    per_key = rows.groupBy("kind", "key").agg(F.max(answered_ok(F.col("status_code"))).alias("recovered"))
    failures = rows.filter(failed).groupBy("kind", "status_code", "key").agg(F.count("*").alias("n"))
    return (
        failures.join(per_key, ["kind", "key"], "left")
        .groupBy("kind", "status_code")
        .agg(
            F.sum("n").alias("n_responses"),
            F.count("*").alias("n_keys"),
            F.count_if(F.col("recovered")).alias("n_recovered"),
        )
    )


def success_counts(rows: DataFrame, window_start) -> DataFrame:
    status = F.col("status_code")
    return rows.groupBy(window_start.alias("window_start")).agg(
        F.count("*").alias("attempts"),
        F.count_if(answered_ok(status)).alias("ok"),
        F.count_if(is_error_status(status)).alias("http_failed"),
        F.count_if(status.isNull()).alias("transport_failed"),
    )


def delivery_success_rate_hourly(responses: DataFrame) -> DataFrame:
    """Observation delivery per UTC hour of attempt: attempts, outcomes and success rate."""
    rows = distinct_responses(responses.filter(F.col("kind") == "observation"))
    counts = success_counts(rows, F.date_trunc("hour", "attempted_at"))
    return counts.withColumn("success_rate", F.col("ok") / F.col("attempts"))


# The response-log jobs' results stated in DuckDB SQL, for the tests.
JSON_ID_SQL = """
CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          AND coalesce(json_type(body, '$."@iot.id"'), 'NULL') <> 'NULL'
       THEN json_extract_string(body, '$."@iot.id"')
     WHEN json_valid(body) AND json_type(body) = 'OBJECT'
          AND coalesce(json_type(body, '$.id'), 'NULL') <> 'NULL'
       THEN json_extract_string(body, '$.id')
     WHEN regexp_matches(location, '\\(([^)]+)\\)$')
       THEN trim(regexp_extract(location, '\\(([^)]+)\\)$', 1), '''')
END
"""

RESOLVE_ENTITY_IDS_SQL = f"""
SELECT DISTINCT response_id, kind, key, {JSON_ID_SQL} AS id FROM responses
"""

ENTITY_ID_MAPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM responses WHERE kind IN ('thing', 'sensor', 'observed_property', 'datastream'))
SELECT kind, key, {JSON_ID_SQL} AS id, response_id FROM d
QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY attempted_at DESC, response_id DESC) = 1
"""

SHAPE_RECEIPTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM responses WHERE kind IN ('observation', 'datastream'))
SELECT response_id, kind, sensor_id,
       CASE WHEN kind = 'datastream' THEN {JSON_ID_SQL} ELSE datastream_id END AS datastream_id,
       status_code, coalesce(status_code NOT BETWEEN 400 AND 599, false) AS ok,
       substring(body, 1, 500) AS body, error
FROM d
"""

LATEST_RESPONSE_PER_KEY_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
l AS (SELECT *, count(*) OVER (PARTITION BY kind, key) AS attempts,
             coalesce(bool_or(coalesce(status_code NOT BETWEEN 400 AND 599, false)) OVER (PARTITION BY kind, key), false) AS ever_ok
      FROM d
      QUALIFY row_number() OVER (PARTITION BY kind, key ORDER BY attempted_at DESC, response_id DESC) = 1)
SELECT kind, key, response_id, attempt, status_code,
       coalesce(status_code NOT BETWEEN 400 AND 599, false) AS ok, attempts, ever_ok
FROM l
"""

DELIVERY_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id FROM readings),
o AS (SELECT batch_id, pos, count(*) AS attempts,
             bool_or(coalesce(status_code NOT BETWEEN 400 AND 599, false)) AS delivered
      FROM (SELECT DISTINCT * FROM responses WHERE kind = 'observation') GROUP BY batch_id, pos)
SELECT r.batch_id, r.pos, r.sensor_id, coalesce(o.attempts, 0) AS attempts,
       CASE WHEN o.delivered THEN 'delivered' WHEN coalesce(o.attempts, 0) > 0 THEN 'failed' ELSE 'never_sent' END AS state
FROM r LEFT JOIN o USING (batch_id, pos)
"""

DELIVERY_FAILURES_BY_STATUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
k AS (SELECT kind, key, bool_or(coalesce(status_code NOT BETWEEN 400 AND 599, false)) AS recovered FROM d GROUP BY kind, key),
f AS (SELECT * FROM d WHERE status_code IS NULL OR status_code BETWEEN 400 AND 599)
SELECT kind, status_code, count(*) AS n_responses, count(DISTINCT key) AS n_keys,
       count(DISTINCT CASE WHEN k.recovered THEN key END) AS n_recovered
FROM f JOIN k USING (kind, key) GROUP BY kind, status_code
"""

DELIVERY_SUCCESS_RATE_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses WHERE kind = 'observation')
SELECT date_trunc('hour', attempted_at) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code NOT BETWEEN 400 AND 599) AS ok,
       count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS http_failed,
       count(*) FILTER (WHERE status_code IS NULL) AS transport_failed,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code NOT BETWEEN 400 AND 599) / count(*) AS success_rate
FROM d GROUP BY 1
"""


def delivery_latency_hourly(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Seconds from measurement to first successful delivery, per UTC hour of measurement.

    Each reading with a successful observation response counts once, at its
    earliest success.  Percentiles are estimated with the same mergeable
    summaries as the value quantiles; count, mean and maximum are exact.
    """
    rows = distinct_readings(readings.select("batch_id", "pos", "timestamp"))
    ok = distinct_responses(responses.filter(F.col("kind") == "observation")).filter(answered_ok(F.col("status_code")))
    first_ok = ok.groupBy("batch_id", "pos").agg(F.min("attempted_at").alias("delivered_at"))
    latency = (F.unix_micros("delivered_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    joined = rows.join(first_ok, ["batch_id", "pos"]).select(
        F.date_trunc("hour", "timestamp").alias("hour"), latency.alias("latency")
    )
    quantiles = F.percentile_approx("latency", [0.5, 0.95], 10_000)
    return (
        joined.groupBy("hour")
        .agg(
            F.count("*").alias("n_delivered"),
            F.avg("latency").alias("mean_latency"),
            quantiles.alias("_q"),
            F.max("latency").alias("max_latency"),
        )
        .select(
            "hour",
            "n_delivered",
            "mean_latency",
            F.col("_q")[0].alias("p50_latency"),
            F.col("_q")[1].alias("p95_latency"),
            "max_latency",
        )
    )

PUBLISHED_OBSERVATIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings),
a AS (SELECT batch_id, pos, datastream_id, {JSON_ID_SQL} AS observation_id FROM responses
      WHERE kind = 'observation' AND status_code NOT BETWEEN 400 AND 599
      QUALIFY row_number() OVER (PARTITION BY batch_id, pos ORDER BY attempted_at DESC, response_id DESC) = 1),
l AS (SELECT *, {LOCAL_MICROS_SQL} AS lu FROM r JOIN a USING (batch_id, pos))
SELECT batch_id, pos, timestamp::DATE AS day, datastream_id, observation_id, {PHENOMENON_TIME_SQL} AS phenomenonTime,
       value AS result, coalesce(quality, 'good') AS resultQuality,
       struct_pack(sensor_id := sensor_id, sensor_name := sensor_name, observed_property := observed_property,
                   unit := unit, thing_name := coalesce(thing_name, 'Wastewater Treatment Demo')) AS parameters
FROM l
"""
