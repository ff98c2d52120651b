"""Receipts survive a job that breaks off while it sends; several requests go out side by side."""

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.plans import delivery, streams
from obsrelay.session import run_path
from obsrelay.sinks import delivery as sending
from obsrelay.sinks.journal import TaskReceipts, qualified
from obsrelay.sinks.requests import send_requests
from obsrelay.sinks.transport import Answer, DigestTransport
from tests.conftest import data_dir
from tests.transports import broken, sent


def requests(spark, count, sensors):
    return spark.range(count).select(
        F.concat(F.lit("s"), F.col("id") % sensors).alias("sensor_id"),
        F.col("id").alias("batch_id"),
        F.lit("observation").alias("_kind"),
        F.col("id").cast("string").alias("_key"),
        F.lit("{}").alias("_body"),
        F.lit("https://rehearsal.invalid").alias("_url"),
    )


def test_what_has_a_receipt_is_not_sent_again_after_a_crash(spark):
    transport, path = broken("1777"), run_path(spark, "test-journal")
    often = Connector(commit_seconds=0)
    with pytest.raises(Exception, match="goes down"):
        send_requests(requests(spark, 4000, 40), transport, ["sensor_id", "batch_id"], path, often)
    kept = {r["_key"] for r in spark.read.option("recursiveFileLookup", "true").parquet(path).collect()}
    before = sent(transport)
    assert 0 < len(kept) < 4000 and kept <= set(before)
    os.remove(f"{transport.folder}/broken")
    receipts = send_requests(requests(spark, 4000, 40), transport, ["sensor_id", "batch_id"], path, often)
    assert receipts.count() == receipts.select("_key").distinct().count() == 4000
    again = sent(transport)
    assert all(again.count(key) == 1 for key in kept)


def test_a_task_knows_the_receipts_of_its_earlier_tries(spark):
    import pyarrow as pa

    folder = qualified(spark, run_path(spark, "test-tries")) + "/task=3"
    assert TaskReceipts(folder, 0).sent_before() == set()
    with pytest.raises(RuntimeError), TaskReceipts(folder, 60) as receipts:
        receipts.add(pa.RecordBatch.from_pydict({"_kind": ["observation"], "_key": ["1:0"]}))
        raise RuntimeError("broke off")
    assert TaskReceipts(folder, 0).sent_before() == {("observation", "1:0")}


class SlowTransport(DigestTransport):
    def post(self, url, body, kind, key):
        time.sleep(0.01)
        return Answer(201, None, str(time.monotonic_ns()))


def test_more_requests_in_flight_finish_sooner_and_keep_order(spark):
    took = {}
    for in_flight in (1, 8):
        rows = requests(spark, 400, 25)
        receipts = send_requests(
            rows, SlowTransport(), ["sensor_id", "batch_id"], run_path(spark, "test-lanes"), Connector(in_flight=in_flight), tasks=1
        ).collect()
        times = [int(r.response) for r in receipts]
        took[in_flight] = max(times) - min(times)
        for sensor in {r.sensor_id for r in receipts}:
            mine = sorted((int(r.response), r.batch_id) for r in receipts if r.sensor_id == sensor)
            assert [batch for _, batch in mine] == sorted(batch for _, batch in mine)
    assert took[8] < took[1] / 2


def test_a_stream_that_crashed_while_sending_repeats_nothing(spark):
    tables = data_dir("sf0.001")
    want = delivery.ingest_and_forward(spark, tables)
    keys = [f"{r.batch_id}:{r.pos}" for r in want.where("message is null").orderBy("batch_id", "pos").collect()]
    transport, base = broken(keys[len(keys) // 2]), run_path(spark, "test-crash")
    job = {
        "connector": Connector(base_url="https://rehearsal.invalid/v1.1", commit_seconds=0),
        "transport": transport, "out": f"{base}/out", "checkpoint": f"{base}/checkpoint",
    }
    with pytest.raises(Exception, match="goes down"):
        streams.stream_forward(spark, tables, **job)
    kept = {r["_key"] for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/out/receipts").collect()}
    os.remove(f"{transport.folder}/broken")
    got = streams.stream_forward(spark, tables, **job)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    again = sent(transport)
    assert set(again) == set(keys) and all(again.count(key) == 1 for key in kept)


def test_receipts_of_a_fast_server_do_not_pile_up(spark):
    folder = qualified(spark, run_path(spark, "test-fast"))
    # Answers made up for the test, 1 MB a batch.
    batch = pa.RecordBatch.from_pydict({"_kind": ["observation"] * 1000, "_key": ["1:0"] * 1000, "response": ["x" * 1000] * 1000})
    with TaskReceipts(folder, 3600) as receipts:
        for _ in range(50):
            receipts.add(batch)
            assert sum(part.nbytes for part in receipts.waiting) < 20_000_000
    assert spark.read.parquet(folder).count() == 50_000


def test_many_requests_of_one_sensor_are_sent_in_portions_and_in_order(spark, monkeypatch):
    # Readings made up for the test: one sensor has nearly all of them.
    monkeypatch.setattr(sending, "ROWS_AT_ONCE", 1000)
    rows = spark.range(5000).selectExpr(
        "id div 10 as batch_id", "int(id % 10) as pos", "if(id % 50 = 0, 'rare', 'hot') as sensor_id", "'1' as datastream_id",
        "'n' as sensor_name", "'p' as observed_property", "'u' as unit", "1D as value", "timestamp_seconds(id) as timestamp",
        "'Z' as tz", "'good' as quality", "'t' as thing_name",
    )
    transport, path = broken(None), run_path(spark, "test-portions")
    server = Connector(base_url="https://rehearsal.invalid/v1.1")
    receipts = sending.send_observations(spark, sending.by_arrival(rows), server, transport, path)
    assert receipts.count() == 5000 == len(set(sent(transport)))
    runs = receipts.groupBy(F.regexp_extract(F.input_file_name(), "run=([^/]+)", 1).alias("run")).agg(
        F.count("*").alias("n"), F.min("batch_id").alias("low"), F.max("batch_id").alias("high")
    ).orderBy("low").collect()
    assert len(runs) == 5 and max(r.n for r in runs) <= 1100
    assert all(a.high < b.low for a, b in zip(runs, runs[1:]))
    # Sent again, nothing goes out.
    assert sending.send_observations(spark, sending.by_arrival(rows), server, transport, path).count() == 5000
    assert len(sent(transport)) == 5000


def test_receipts_carry_columns_of_their_reading(spark):
    # One reading, made up for the test.
    row = spark.sql(
        "select 1L as batch_id, 0 as pos, 's' as sensor_id, '1' as datastream_id, 'n' as sensor_name, 'p' as observed_property, "
        "'u' as unit, 1D as value, timestamp_seconds(0) as timestamp, 'Z' as tz, 'good' as quality, 't' as thing_name, 3 as attempt"
    )
    server = Connector(base_url="https://rehearsal.invalid/v1.1")
    sent_once = sending.send_observations(spark, row, server, DigestTransport(), run_path(spark, "test-carry"), carry=("attempt",))
    assert [(r._key, r.attempt) for r in sent_once.collect()] == [("1:0", 3)]
