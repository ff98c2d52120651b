"""Registration runs that share a registry log: versions of their own, nothing lost, nothing registered twice."""

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from obsrelay.operators.registry import merge_registry
from obsrelay.plans import catalogue
from obsrelay.session import prepare, run_path
from obsrelay.sinks.registry_log import RegistryLog
from obsrelay.sinks.transport import Answer, DigestTransport
from tests.conftest import data_dir


def ids(spark, run, sensors):
    return spark.createDataFrame([(s, f"{run}-{s}") for s in sensors], "sensor_id string, datastream_id string").coalesce(1)


def test_runs_at_once_get_versions_of_their_own(spark):
    path = run_path(spark, "test-registry-log")
    with ThreadPoolExecutor(8) as pool:
        done = list(pool.map(lambda run: RegistryLog(spark, path).append(ids(spark, run, [f"s{run}", "shared"]), after=6), range(8)))
    assert sorted(d.first().version for d in done) == list(range(7, 15))
    assert RegistryLog(spark, path).rows().count() == 16


def test_snapshots_keep_the_current_map(spark):
    log = RegistryLog(spark, run_path(spark, "test-registry-log"), snapshot_after=3)
    for run in range(7):
        log.append(ids(spark, run, ["every", f"only{run}"]), after=0)
    folder, included = log._snapshot()
    assert included == {1, 2, 3, 4, 5, 6} and folder
    assert log.rows().count() == 7 + 2
    current = {r.sensor_id: (r.datastream_id, r.version) for r in merge_registry(log.rows()).collect()}
    assert current == {"every": ("6-every", 7)} | {f"only{run}": (f"{run}-only{run}", run + 1) for run in range(7)}


def test_a_second_registration_asks_only_for_what_is_missing(spark):
    tables, log = data_dir("sf0.001"), run_path(spark, "test-registry-log")
    first = {r.sensor_id: r for r in catalogue.register_catalogue(spark, tables, registry_log_path=log).collect()}
    missing = {s for s, r in first.items() if not r.ok}
    again = {r.sensor_id for r in catalogue.register_catalogue(spark, tables, registry_log_path=log).collect()}
    assert len(missing) < len(first) and again == missing


class ForgetsIds(DigestTransport):
    """Accepts every first try without naming an id (made up for the test)."""

    def post(self, url, body, kind, key):
        if key.endswith((":2", ":3")):
            return Answer(201, None, json.dumps({"@iot.id": hashlib.md5(key.encode()).hexdigest()}))
        return Answer(201, None, "")


def test_an_answer_without_an_id_is_tried_again(spark):
    prepare(spark)
    rows = catalogue.register_with_retries(spark, data_dir("sf0.001"), transport=ForgetsIds())
    assert rows.where("kind = 'datastream'").count() > 0
    assert rows.where((F.col("attempts") != 2) | ~F.col("ok") | F.col("id").isNull()).count() == 0
