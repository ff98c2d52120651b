"""Plan properties: Python runs only in the request sinks; results do not depend on partitioning."""

import pytest

from obsrelay.operators import profiles, registry, timing
from obsrelay.plans import catalogue, ingest, readings, responses
from obsrelay.plans import registry as registry_jobs
from obsrelay.session import prepare
from tests.compare import norm
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")

JOBS = [
    ingest.validate_readings, ingest.gate_batches, ingest.ingest_preview, ingest.bridge_quality_report,
    readings.observation_bodies, readings.preview_documents, readings.sensor_inventory, readings.late_readings,
    readings.check_units, readings.approx_value_quantiles, registry_jobs.route_readings, registry_jobs.registry_conflicts,
    responses.entity_id_maps, responses.shape_receipts, catalogue.link_datastreams, catalogue.registration_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_outside_the_sinks(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    prepare(spark)
    tables = data_dir("odd")
    raw = spark.read.parquet(f"{tables}/readings.parquet")
    reg = spark.read.parquet(f"{tables}/registry.parquet")
    shuffled = raw.repartition(parts)
    assert rows(timing.sensor_metadata_changes(shuffled)) == rows(timing.sensor_metadata_changes(raw))
    assert rows(profiles.batch_profile(shuffled, reg)) == rows(profiles.batch_profile(raw, reg))
    assert rows(registry.route_readings(shuffled, reg.repartition(parts))) == rows(registry.route_readings(raw, reg))
