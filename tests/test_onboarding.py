"""Registering and delivering a new site's envelopes in one run, and planning a run.

The envelopes are made up for this test.
"""

import datetime as dt
import hashlib
import json

from obsrelay.config import Connector
from obsrelay.plans.onboarding import onboard_and_forward, plan_next_run
from obsrelay.session import prepare, run_path
from tests.conftest import data_dir


def accepted(kind, key):
    return hashlib.md5(f"{kind}:{key}".encode()).hexdigest()[-1] != "f"


def new_site(spark, registry):
    """A folder with forty sensors' readings in four envelopes, one of which is malformed."""
    def element(i):
        return {
            "sensor_id": f"mill/{i}", "sensor_name": f"Mill {i}", "observed_property": f"torque_{i % 7}", "unit": "Nm",
            "value": i / 4, "timestamp": "2026-03-11T05:10:00Z", "thing_name": "Mill hall",
        }

    bodies = [json.dumps({"readings": [element(i) for i in range(a, a + 20)]}) for a in (0, 10, 20)] + ["{"]
    folder, at = run_path(spark, "test-site"), dt.datetime(2026, 3, 11, 5, 11)
    prepare(spark).createDataFrame(
        [(n, "mill", at, body) for n, body in enumerate(bodies)], "batch_id bigint, source string, received_at timestamp, body string"
    ).write.parquet(f"{folder}/envelopes.parquet")
    spark.createDataFrame(registry, "sensor_id string, datastream_id string, version bigint").write.parquet(f"{folder}/registry.parquet")
    return folder, {(n, p): a + p for n, a in enumerate((0, 10, 20)) for p in range(20)}


def test_new_sensors_are_registered_before_their_readings_go_out(spark):
    for registry in ([], [("mill/3", "77", 0), ("mill/4", "", 0)]):
        folder, sent = new_site(spark, registry)
        rows = onboard_and_forward(spark, folder).collect()
        assert {(r.batch_id, r.pos): r.sensor_id for r in rows} == {k: f"mill/{i}" for k, i in sent.items()} and len(rows) == len(sent)
        for r in rows:
            i = sent[r.batch_id, r.pos]
            known = bool(registry) and i == 3
            new = not known and accepted("thing", "Mill hall") and all(
                accepted(*e) for e in (("sensor", r.sensor_id), ("observed_property", f"torque_{i % 7}"), ("datastream", r.sensor_id))
            )
            assert r.newly_registered == new and (r.datastream_id is not None) == (known or new)
            assert (r.message is None) == (known or new)
            assert r.ok == ((known or new) and accepted("observation", f"{r.batch_id}:{r.pos}"))
    assert "phenomenonTime" in onboard_and_forward(spark, folder, Connector()).columns


def test_plan_lists_all_requests_still_to_make(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        plan = {(r.kind, r.key): r for r in plan_next_run(spark, folder, Connector(base_url="https://x.invalid/v1/")).collect()}
        readings, registry, responses = (prepare(spark).read.parquet(f"{folder}/{t}.parquet").collect() for t in ("readings", "registry", "responses"))
        usable = {r.sensor_id for r in registry if r.datastream_id}
        arrived = {(r.batch_id, r.pos) for r in responses if r.kind == "observation" and r.status_code and not 400 <= r.status_code < 600}
        pending = {f"{r.batch_id}:{r.pos}": r.sensor_id for r in readings if (r.batch_id, r.pos) not in arrived}
        attempts = {}
        for r in responses:
            key = f"{r.batch_id}:{r.pos}" if r.kind == "observation" else r.key
            attempts[r.kind, key] = max(attempts.get((r.kind, key), 0), r.attempt or 0)
        assert {k for kind, k in plan if kind == "observation"} == set(pending)
        assert {k for kind, k in plan if kind == "datastream"} == {r.sensor_id for r in readings} - usable
        for (kind, key), r in plan.items():
            assert r.attempt == attempts.get((kind, key), 0) + 1
            body = json.loads(r.body)
            if kind == "observation":
                assert (r.datastream_id is not None) == (pending[key] in usable)
                assert body["Datastream"] == {"@iot.id": r.datastream_id} and r.endpoint == "https://x.invalid/v1/Observations"
            if kind == "datastream":
                assert body["Thing"] == {"@iot.id": None} == body["Sensor"]
