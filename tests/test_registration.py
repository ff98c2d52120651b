"""Registering the catalogue against the offline digest server."""

import hashlib

from pyspark.sql import functions as F

from obsrelay.plans import catalogue
from obsrelay.session import prepare
from tests.conftest import data_dir


def digest_ok(kind, key):
    return hashlib.md5(f"{kind}:{key}".encode()).hexdigest()[-1] != "f"


def expected(spark, tables):
    prepare(spark)
    readings = spark.read.parquet(f"{tables}/readings.parquet").collect()
    registry = spark.read.parquet(f"{tables}/registry.parquet").collect()
    usable = {r.sensor_id for r in registry if r.datastream_id not in (None, "")}
    last = {}
    for r in sorted(readings, key=lambda r: (r.batch_id, r.pos)):
        last[r.sensor_id] = r
    todo = {s: r for s, r in last.items() if s not in usable}
    out = {}
    for sensor, r in todo.items():
        thing = r.thing_name if r.thing_name is not None else "Wastewater Treatment Demo"
        ready = digest_ok("thing", thing) and digest_ok("sensor", sensor) and digest_ok("observed_property", r.observed_property)
        out[sensor] = (not ready, ready and digest_ok("datastream", sensor))
    return out


def test_register_catalogue_matches_digest_rules(spark):
    tables = data_dir("sf0.01")
    want = expected(spark, tables)
    got = {r.sensor_id: (r.held_back, r.ok) for r in catalogue.register_catalogue(spark, tables).collect()}
    assert got == want


def test_register_entities_posts_parents_before_datastreams(spark):
    tables = data_dir("odd")
    rows = catalogue.register_entities(spark, tables)
    kinds = {r.kind for r in rows.collect()}
    assert kinds <= {"thing", "sensor", "observed_property", "datastream"}
    held = rows.filter((F.col("kind") == "datastream") & ~F.col("requested"))
    assert held.filter(F.col("status_code").isNotNull() | F.col("ok")).count() == 0
    ok = rows.filter(F.col("ok"))
    assert ok.filter(F.col("id").isNull()).count() == 0


def test_retries_settle_every_entity(spark):
    tables = data_dir("sf0.01")
    rows = {(r.kind, r.key): r for r in catalogue.register_with_retries(spark, tables, max_attempts=3).collect()}
    for (kind, key), row in rows.items():
        assert 0 <= row.attempts <= 3
        if row.ok:
            tries = [key if a == 1 else f"{key}:{a}" for a in range(1, row.attempts + 1)]
            assert digest_ok(kind, tries[-1]) and not any(digest_ok(kind, t) for t in tries[:-1])
        elif kind != "datastream" or row.attempts:
            assert row.attempts == 3


def test_new_ids_append_to_the_registry_log(spark):
    import tempfile

    log = tempfile.mkdtemp(prefix="obsrelay-log-") + "/registry"
    tables = data_dir("sf0.01")
    rows = catalogue.register_catalogue(spark, tables, registry_log_path=log)
    appended = spark.read.parquet(log)
    ok = rows.filter(F.col("ok"))
    assert appended.count() == ok.count() > 0
    top = spark.read.parquet(f"{tables}/registry.parquet").agg(F.max("version")).first()[0]
    assert {r.version for r in appended.select("version").distinct().collect()} == {top + 1}
