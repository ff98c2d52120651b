"""Sending observations: receipts, dry runs, failures and replays."""

import datetime as dt

from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.plans import delivery as delivery_jobs
from obsrelay.operators.readings import distinct_by_arrival, distinct_readings
from obsrelay.session import prepare, run_path
from obsrelay.sinks import delivery as sending
from obsrelay.sinks.delivery import deliver_observations
from obsrelay.sinks.transport import Answer, DigestTransport, Transport
from tests.conftest import data_dir

SERVER = Connector(base_url="https://rehearsal.invalid/v1.1/")
READINGS = "batch_id bigint, pos int, sensor_id string, sensor_name string, observed_property string, unit string, value double, timestamp timestamp, tz string, quality string, thing_name string"


class BrokenForSomeSensors(Transport):
    """A transport that fails in transport for sensor ids starting with 'x' (made up for the test)."""

    def post(self, url, body, kind, key):
        import json

        if json.loads(body)["parameters"]["sensor_id"].startswith("x"):
            return Answer(None, None, None, "ConnectionError: refused")
        return Answer(500, None, "y" * 600)


def readings(spark, rows):
    at = dt.datetime(2026, 4, 17, 10, 0)
    full = [(b, p, s, "n", "pressure", "bar", 1.0, at, "Z", None, None) for b, p, s in rows]
    return prepare(spark).createDataFrame(full, READINGS)


def registry(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, datastream_id string, version bigint")


def test_dry_runs_send_nothing(spark):
    rows = readings(spark, [(1, 0, "a")])
    reg = registry(spark, [("a", "7", 0)])
    no_server = deliver_observations(rows, reg, Connector(), DigestTransport())
    assert no_server.mode == "preview" and no_server.receipts is None and no_server.previews.count() == 1
    empty_registry = deliver_observations(rows, reg.limit(0), SERVER, DigestTransport())
    assert empty_registry.receipts is None and empty_registry.previews.count() == 1


def test_registry_with_only_empty_ids_sends_nothing_but_reports(spark):
    rows = readings(spark, [(1, 0, "a"), (1, 1, "b")])
    done = deliver_observations(rows, registry(spark, [("a", "", 0)]), SERVER, DigestTransport())
    report = done.report().collect()
    assert done.receipts.count() == 0
    assert {(r.ok, r.message) for r in report} == {(False, "No datastream mapping available for this sensor.")}


def test_failures_are_receipted_and_the_job_carries_on(spark):
    rows = readings(spark, [(1, 0, "x1"), (1, 1, "a"), (2, 0, "x2"), (2, 1, "zz")])
    reg = registry(spark, [("x1", "1", 0), ("a", "2", 0), ("x2", "3", 1)])
    done = deliver_observations(rows, reg, SERVER, BrokenForSomeSensors())
    report = {(r.batch_id, r.pos): r for r in done.report().collect()}
    assert len(report) == 4
    assert report[(1, 0)].status_code is None and report[(1, 0)].ok is False
    assert report[(1, 1)].status_code == 500 and len(report[(1, 1)].body) == 500
    assert report[(2, 1)].message is not None
    summary = {r.batch_id: r for r in done.summary().collect()}
    assert (summary[1].sent, summary[1].ok_count, summary[1].failed_count, summary[1].unmapped_count) == (1, 0, 1, 0)
    assert (summary[2].sent, summary[2].unmapped_count) == (0, 1)


def test_receipts_are_written_once(spark):
    rows = readings(spark, [(1, 0, "a")])
    path = run_path(spark, "test-receipts")
    done = deliver_observations(rows, registry(spark, [("a", "2", 0)]), SERVER, DigestTransport(), receipts_path=path)
    first = done.receipts.collect()
    assert done.receipts.collect() == first
    assert spark.read.parquet(path).count() == 1


def test_copies_are_removed_by_one_sort_without_hash_tables(spark, monkeypatch):
    plans = []

    def written(rows, write=sending.by_arrival):
        plans.append(rows.sortWithinPartitions("batch_id")._jdf.queryExecution().executedPlan().toString())
        return write(rows)

    monkeypatch.setattr(sending, "by_arrival", written)
    rows = readings(spark, [(1, 0, "a"), (1, 0, "a"), (1, 1, "b")])
    done = deliver_observations(rows, registry(spark, [("a", "2", 0)]), SERVER, DigestTransport())
    assert done.report().count() == 2
    assert len(plans) == 1 and "HashAggregate" not in plans[0] and plans[0].count("Sort [") == 1


def test_removal_by_sorting_keeps_the_rows_of_distinct(spark):
    found = spark.createDataFrame(
        [(1, 0, "a", 0.0), (1, 0, "a", -0.0), (1, 0, "b", 1.0), (1, 1, None, None), (1, 1, None, None),
         (None, None, "a", float("nan")), (None, None, "a", float("nan")), (None, None, "b", 2.0)],
        "batch_id bigint, pos int, sensor_id string, value double",
    )
    assert sorted(map(str, distinct_by_arrival(found).collect())) == sorted(map(str, distinct_readings(found).collect()))


def test_report_has_one_row_per_reading_and_matches_digest(spark):
    tables = data_dir("odd")
    report = delivery_jobs.delivery_report(spark, tables)
    distinct = spark.read.parquet(f"{tables}/readings.parquet").select("batch_id", "pos").distinct().count()
    assert report.count() == distinct
    assert report.select("batch_id", "pos").distinct().count() == distinct


def test_resume_skips_delivered_readings(spark):
    tables = data_dir("sf0.01")
    prepare(spark)
    responses = spark.read.parquet(f"{tables}/responses.parquet")
    delivered = (
        responses.filter((F.col("kind") == "observation") & F.col("status_code").isNotNull() & ~F.col("status_code").between(400, 599))
        .select("batch_id", "pos").distinct()
    )
    sent = delivery_jobs.resume_delivery(spark, tables)
    assert sent.join(delivered, ["batch_id", "pos"]).count() == 0
    routed = delivery_jobs.delivery_report(spark, tables).filter(F.col("message").isNull())
    assert sent.count() == routed.join(delivered, ["batch_id", "pos"], "left_anti").count()


def test_retry_failed_uses_next_attempt(spark):
    tables = data_dir("sf0.01")
    retried = delivery_jobs.retry_failed_deliveries(spark, tables)
    responses = spark.read.parquet(f"{tables}/responses.parquet").filter(F.col("kind") == "observation")
    last = responses.groupBy("batch_id", "pos").agg(F.max("attempt").alias("last"))
    joined = retried.join(last, ["batch_id", "pos"])
    assert joined.count() == retried.count() > 0
    assert joined.filter(F.col("attempt") != F.col("last") + 1).count() == 0


def test_strict_order_gives_the_same_receipts(spark):
    tables = data_dir("odd")
    prepare(spark)
    rows = spark.read.parquet(f"{tables}/readings.parquet")
    reg = spark.read.parquet(f"{tables}/registry.parquet")
    ranged = deliver_observations(rows, reg, SERVER, DigestTransport()).receipts
    strict = deliver_observations(rows, reg, SERVER, DigestTransport(), strict_order=True).receipts
    assert sorted(ranged.collect()) == sorted(strict.collect())


def test_moving_histories_twice_sends_only_what_failed(spark):
    log = run_path(spark, "test-consolidate")
    first = delivery_jobs.consolidate_datastreams(spark, data_dir("sf0.001"), response_log_path=log)
    failed = {(r.batch_id, r.pos, r.attempt + 1) for r in first.where("not ok").collect()}
    assert first.count() > len(failed) > 0
    second = delivery_jobs.consolidate_datastreams(spark, data_dir("sf0.001"), response_log_path=log)
    assert {(r.batch_id, r.pos, r.attempt) for r in second.collect()} == failed
