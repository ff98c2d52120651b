"""A small site's readings through previews, registration and delivery, with counts worked out by hand.

The readings are made up for this test.
"""

import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators import catalogue, observations
from obsrelay.session import prepare, run_path
from obsrelay.sinks import registration
from obsrelay.sinks.delivery import deliver_observations
from obsrelay.sinks.transport import Answer, DigestTransport
from obsrelay.sources.tables import read_table
from obsrelay.plans import delivery as jobs
from tests.conftest import data_dir

SERVER = Connector(base_url="https://rehearsal.invalid/v1.1")
AT = dt.datetime(2026, 3, 9, 22, 45)
SITE = [
    (31, 0, "basin2/o2", "Basin 2 oxygen probe", "dissolved_oxygen", "mg/L", 2.07),
    (31, 1, "basin2/nh4", "Basin 2 ammonium", "ammonium", "mg/L", 0.61),
    (31, 2, "basin5/o2", "Basin 5 oxygen probe", "dissolved_oxygen", "mg/L", 1.94),
    (32, 0, "clarifier-sludge", "Sludge blanket", "sludge_level", "cm", 88.0),
    (32, 1, "blower-7-amps", "Blower 7", "motor_current", "A", 63.5),
]


def site(spark):
    return prepare(spark).createDataFrame(
        [r + (AT, "Z", None, "Aeration hall") for r in SITE],
        "batch_id bigint, pos int, sensor_id string, sensor_name string, observed_property string, unit string, "
        "value double, timestamp timestamp, tz string, quality string, thing_name string",
    )


def no_registry(spark):
    return spark.createDataFrame([], "sensor_id string, datastream_id string, version bigint")


def test_previews_hold_the_readings(spark):
    previews = observations.observation_previews(site(spark)).orderBy("batch_id", "pos").collect()
    assert [p.result for p in previews] == [r[-1] for r in SITE]
    assert {p.phenomenonTime for p in previews} == {"2026-03-09T22:45:00Z"} and {p.resultQuality for p in previews} == {"good"}
    names = {p.name for p in catalogue.observed_property_entities(site(spark)).collect()}
    assert names == {"Dissolved Oxygen", "Ammonium", "Sludge Level", "Motor Current"}


def test_dry_run_lists_what_a_registration_asks_for(spark):
    dry = registration.register_entities(site(spark), no_registry(spark), Connector(), None, run_path(spark, "dry"))
    live = registration.register_entities(site(spark), no_registry(spark), SERVER, DigestTransport(), run_path(spark, "live"))
    planned = {(e.kind, e.key) for e in dry.entities.collect()}
    # One asset, five sensors, four properties and a datastream for each sensor.
    assert len(planned) == 15 and planned == {(e.kind, e.key) for e in live.entities.collect()}
    again = registration.register_with_retries(site(spark), no_registry(spark), Connector(), None, run_path(spark, "dry"))
    assert {(e.kind, e.key, e.attempts) for e in again.collect()} == {(*e, 0) for e in planned}


def test_requests_of_a_sensor_stay_in_order_in_one_task(spark):
    from obsrelay.sinks.requests import send_requests

    class Recorder(DigestTransport):
        """Answers with its task and how many requests came before."""

        def post(self, url, body, kind, key):
            self.sent = getattr(self, "sent", -1) + 1
            return Answer(201, None, f"{TaskContext.get().partitionId()} {self.sent}")

    rows = spark.range(400).select(
        F.concat(F.lit("s"), F.col("id") % 3).alias("sensor_id"), F.col("id").alias("batch_id"), F.lit("observation").alias("_kind"),
        F.concat(F.col("id"), F.lit(":0")).alias("_key"), F.lit("{}").alias("_body"), F.lit("https://rehearsal.invalid").alias("_url"),
    )
    sent = send_requests(rows, Recorder(), ["sensor_id", "batch_id"], run_path(spark, "order")).collect()
    assert len(sent) == 400
    for sensor in ("s0", "s1", "s2"):
        mine = [(*map(int, r.response.split()), r.batch_id) for r in sent if r.sensor_id == sensor]
        assert len({task for task, *_ in mine}) == 1
        assert [batch for *_, batch in sorted(mine)] == sorted(batch for *_, batch in mine)


def test_a_second_replay_sends_only_what_failed(spark):
    folder, log = data_dir("sf0.001"), run_path(spark, "test-log")
    first = jobs.resume_delivery(spark, folder, response_log_path=log).cache()
    second = jobs.resume_delivery(spark, folder, response_log_path=log).cache()
    failed = {(r.batch_id, r.pos) for r in first.filter("not ok").collect()}
    assert failed and {(r.batch_id, r.pos) for r in second.collect()} == failed
    logged = spark.read.parquet(log)
    assert logged.count() == logged.select("response_id").distinct().count() == first.count() + second.count()
    assert logged.groupBy("batch_id", "pos").agg(F.count("*").alias("n"), F.countDistinct("attempt").alias("a")).filter("n <> a").count() == 0


def test_replays_send_nothing_without_a_server(spark):
    class Refuses:
        def __getattr__(self, name):
            raise AssertionError("a request was made")

    folder = data_dir("sf0.001")
    for job in (jobs.resume_delivery, jobs.retry_failed_deliveries, jobs.retry_until_delivered):
        assert "phenomenonTime" in job(spark, folder, Connector(), Refuses()).columns


def test_sites_without_a_registry_get_previews(spark):
    assert read_table(spark, data_dir("sf0.001"), "registry").count() > 0
    assert deliver_observations(site(spark), no_registry(spark), SERVER, DigestTransport()).receipts is None
