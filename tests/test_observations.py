"""Observation bodies and previews against a plain-Python construction."""

import json

import pytest

from obsrelay.plans import readings as reading_jobs
from obsrelay.session import prepare
from tests.conftest import data_dir


def usable_map(registry_rows):
    best = {}
    for sensor_id, datastream_id, version in registry_rows:
        if datastream_id in (None, ""):
            continue
        if sensor_id not in best or version > best[sensor_id][1]:
            best[sensor_id] = (datastream_id, version)
    return {k: v[0] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bodies_match_python(spark, folder):
    tables = data_dir(folder)
    prepare(spark)
    readings = {(r.batch_id, r.pos): r for r in spark.read.parquet(f"{tables}/readings.parquet").collect()}
    mapping = usable_map(spark.read.parquet(f"{tables}/registry.parquet").collect())
    got = {(r.batch_id, r.pos): r for r in reading_jobs.observation_bodies(spark, tables).collect()}
    want = {k: r for k, r in readings.items() if r.sensor_id in mapping}
    assert set(got) == set(want)
    for key, reading in want.items():
        row = got[key]
        body = json.loads(row.body)
        assert set(body) == {"phenomenonTime", "result", "resultQuality", "Datastream", "parameters"}
        assert body["Datastream"] == {"@iot.id": mapping[reading.sensor_id]}
        assert body["phenomenonTime"] == row.phenomenonTime
        assert body["resultQuality"] == (reading.quality if reading.quality is not None else "good")
        assert body["parameters"] == {
            "sensor_id": reading.sensor_id, "sensor_name": reading.sensor_name,
            "observed_property": reading.observed_property, "unit": reading.unit,
        }
        assert body["result"] == reading.value or (body["result"] != body["result"] and reading.value != reading.value)


def test_entity_bodies_hold_no_local_keys(spark):
    from obsrelay.plans import catalogue

    rows = catalogue.entity_bodies(spark, data_dir("odd")).collect()
    kinds = {r.kind for r in rows}
    assert kinds == {"thing", "sensor", "observed_property"}
    for row in rows:
        body = json.loads(row.body)
        if row.kind == "thing":
            assert set(body) == {"name", "description", "properties"} and body["name"] == row.key
        elif row.kind == "sensor":
            assert set(body) == {"name", "description", "encodingType", "metadata"}
            assert body["metadata"].endswith(row.key)
        else:
            assert set(body) == {"name", "definition", "description"}
            assert body["name"] == row.key.replace("_", " ").title()


def test_link_datastreams_keeps_null_links(spark):
    from obsrelay.plans import catalogue

    for row in catalogue.link_datastreams(spark, data_dir("sf0.01")).collect():
        body = json.loads(row.body)
        assert body["Thing"] == {"@iot.id": row.thing_id}
        assert body["Sensor"] == {"@iot.id": row.sensor_ref_id}
        assert body["ObservedProperty"] == {"@iot.id": row.observed_property_id}
