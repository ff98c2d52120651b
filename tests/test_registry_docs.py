"""Mapping documents to seed pairs, against Python's json module and str()."""

import datetime as dt
import json

import pytest

from obsrelay.plans import registry as registry_jobs
from obsrelay.session import prepare
from obsrelay.sources.registry_docs import read_registry_seed
from tests.conftest import data_dir


def python_pairs(docs):
    pairs = {}
    for doc_id, loaded_at, body in docs:
        try:
            doc = json.loads(body.strip())
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for key, value in doc.items():
            if value is None or isinstance(value, (dict, list)):
                continue
            pairs[(doc_id, key)] = (str(value), loaded_at)
    return pairs


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_seed_pairs_match_python(spark, folder):
    tables = data_dir(folder)
    docs = prepare(spark).read.parquet(f"{tables}/registry_docs.parquet").collect()
    want = python_pairs(docs)
    got = {(r.doc_id, r.sensor_id): r.datastream_id for r in registry_jobs.read_registry_seed(spark, tables).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    latest = {}
    for (doc_id, key), (value, loaded_at) in want.items():
        if key not in latest or (loaded_at, doc_id) > latest[key][1]:
            latest[key] = (value, (loaded_at, doc_id))
    seeded = {r.sensor_id: (r.datastream_id, r.doc_id) for r in registry_jobs.seed_registry(spark, tables).collect()}
    assert seeded == {k: (v[0], v[1][1]) for k, v in latest.items()}


def test_single_quoted_documents_give_no_pairs(spark):
    bodies = ["{'s1': '7'}", '{"s2": "8"}', "{\"s3\": '9'}"]
    rows = [(i, dt.datetime(2026, 3, 1), body) for i, body in enumerate(bodies)]
    docs = prepare(spark).createDataFrame(rows, "doc_id bigint, loaded_at timestamp, body string")
    assert [(r.sensor_id, r.datastream_id) for r in read_registry_seed(docs).collect()] == [("s2", "8")]
