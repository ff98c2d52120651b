"""Lost ids, rejected batches and failed requests are made good once, not again by the next run."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.plans import recovery
from obsrelay.session import prepare, run_path
from tests import rules
from tests.conftest import data_dir


def test_a_completed_registry_needs_no_recovery(spark):
    log = run_path(spark, "test-recovered")
    first = recovery.recover_registry(spark, data_dir("sf0.01"), log)
    assert first.count() > 0
    again = recovery.recover_registry(spark, data_dir("sf0.01"), log)
    assert again.count() == 0 and again.dtypes == first.dtypes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_readings_of_rejected_envelopes_go_out(spark, folder):
    tables = data_dir(folder)
    bodies = prepare(spark).read.parquet(f"{tables}/envelopes.parquet").select("batch_id", "body").collect()
    registry = spark.read.parquet(f"{tables}/registry.parquet").collect()
    registered = {r.sensor_id for r in registry if r.datastream_id}
    accepted, valid = set(), {}
    for batch_id, body in sorted(bodies):
        checked = [rules.check(e) for e in rules.parse_body(body) or []]
        whole = all(not c["error_fields"] for c in checked)
        for pos, c in enumerate(checked):
            measurement = (c["sensor_id"], c["observed_property"], c["timestamp"])
            if whole:
                accepted.add(measurement)
            elif not c["error_fields"]:
                valid.setdefault(measurement, (batch_id, pos, c["sensor_id"]))
    want = {(b, p, s, s in registered) for m, (b, p, s) in valid.items() if m not in accepted}
    got = recovery.salvage_rejected_readings(spark, tables).collect()
    assert {(r.batch_id, r.pos, r.sensor_id, r.message is None) for r in got} == want and len(got) == len(want) > 0
    for r in got:
        ok = hashlib.md5(f"observation:{r.batch_id}:{r.pos}".encode()).hexdigest()[-1] != "f"
        assert r.status_code == (None if r.message else 201 if ok else 500)


def test_the_queue_is_worked_off_with_growing_delays(spark):
    tables, log = data_dir("sf0.01"), run_path(spark, "test-queue")
    start = prepare(spark).read.parquet(f"{tables}/responses.parquet").agg(F.max("attempted_at")).first()[0]
    before = {(r.batch_id, r.pos): r for r in recovery.work_off_retry_queue(spark, tables, Connector()).collect()}
    assert before and not any(r.sent or r.state == "delivered" for r in before.values())

    first = {(r.batch_id, r.pos): r for r in recovery.work_off_retry_queue(spark, tables, response_log_path=log).collect()}
    assert set(first) == set(before)
    assert {k for k, r in first.items() if r.sent} == {k for k, r in before.items() if r.due_at and r.due_at <= start}
    later = start + dt.timedelta(days=30)
    second = recovery.work_off_retry_queue(spark, tables, now=later, response_log_path=log).collect()
    assert {(r.batch_id, r.pos) for r in second} == {k for k, r in first.items() if r.state != "delivered"}
    for r in second:
        assert r.sent == (first[r.batch_id, r.pos].state == "waiting")
        assert r.attempts == first[r.batch_id, r.pos].attempts + r.sent
        if r.state == "waiting":
            assert r.due_at == later + dt.timedelta(seconds=3600 * 2 ** (r.attempts - 1))
