"""Readings wait for their sensor's registration, across restarts, and go out once."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.plans import delivery, streams
from obsrelay.session import prepare, run_path
from obsrelay.streaming import holding
from obsrelay.streaming.common import latest_snapshot, write_epoch
from tests.conftest import data_dir
from tests.transports import broken, sent

SERVER = Connector(base_url="https://rehearsal.invalid/v1.1", commit_seconds=0)


def outcomes(rows):
    """Comparable with the batch report, whose unmapped readings are the held ones."""
    return {(r.batch_id, r.pos): (r.sensor_id, r.held, r.status_code, r.ok, r.body) for r in rows.collect()}


def test_readings_go_out_once_when_the_registry_catches_up(spark):
    source, base = data_dir("sf0.001"), run_path(spark, "test-site")
    site = f"{base}/tables"
    os.makedirs(site)
    shutil.copyfile(f"{source}/envelopes.parquet", f"{site}/envelopes.parquet")
    registry = prepare(spark).read.parquet(f"{source}/registry.parquet")
    early = F.hash("sensor_id") % 2 == 0
    registry.where(early).coalesce(1).write.parquet(f"{site}/registry.parquet")
    report = delivery.ingest_and_forward(spark, source)
    final = outcomes(report.withColumn("held", F.col("message").isNotNull()))
    transport = broken(None)
    job = {"transport": transport, "out": f"{base}/out", "checkpoint": f"{base}/checkpoint"}

    # Without a server, all readings are held and previewed.
    got = outcomes(streams.stream_hold_and_forward(spark, site, connector=Connector(), **job))
    assert set(got) == set(final) and {(held, ok) for _, held, _, ok, _ in got.values()} == {(True, False)}
    assert spark.read.parquet(f"{base}/out/previews").count() == len(final)

    # With one, the readings of registered sensors go out; a broken-off run repeats nothing.
    first = {r.sensor_id for r in registry.where(early & (F.col("datastream_id") != "")).collect()}
    ready = sorted(f"{b}:{p}" for (b, p), row in final.items() if row[0] in first)
    transport.breaks_at = ready[len(ready) // 2]
    with pytest.raises(Exception, match="goes down"):
        streams.stream_hold_and_forward(spark, site, connector=SERVER, **job)
    kept = {r["_key"] for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{base}/out/receipts").collect()}
    os.remove(f"{transport.folder}/broken")
    got = outcomes(streams.stream_hold_and_forward(spark, site, connector=SERVER, **job))
    assert {f"{b}:{p}" for (b, p), row in got.items() if not row[1]} == set(ready)

    # The rest follows once the registry has the other sensors.
    registry.where(~early).coalesce(1).write.mode("append").parquet(f"{site}/registry.parquet")
    assert outcomes(streams.stream_hold_and_forward(spark, site, connector=SERVER, **job)) == final
    again = sent(transport)
    assert set(again) == {f"{b}:{p}" for (b, p), row in final.items() if not row[1]}
    assert len(again) - len(set(again)) <= len(set(ready) - kept) and all(again.count(key) == 1 for key in kept)


def test_the_registry_is_kept_once_and_readings_wait_only_for_new_sensors(spark):
    # Sensors, ids and values are made up for the test.
    reading = "{s} as sensor_id, string(null) as datastream_id, {b}L as batch_id, 0 as pos, 'n' as sensor_name, 'p' as observed_property, " \
        "'u' as unit, 1D as value, 0L as instant, 'Z' as tz, 'good' as quality, 't' as thing_name, bigint(null) as version"
    entry = "select '{s}', '{d}', null, null, null, null, null, null, null, null, null, null, {v}L"
    out = run_path(spark, "test-routes")
    batches = [
        ["select " + reading.format(s="'a'", b=1), "select " + reading.format(s="'b'", b=2), entry.format(s="a", d="1", v=0)],
        ["select " + reading.format(s="'b'", b=3), "select " + reading.format(s="'a'", b=4)],
        ["select " + reading.format(s="'c'", b=5), entry.format(s="b", d="2", v=1), entry.format(s="a", d="3", v=1)],
    ]
    routed = []
    for epoch, rows in enumerate(batches):
        write_epoch(spark.sql(" union all ".join(rows)), f"{out}/arrived", epoch)
        for _ in range(2):  # A repeated micro-batch gives the same rows.
            holding.route_arrivals(spark, out, epoch)
        got = spark.read.parquet(f"{out}/routed/epoch={epoch}").collect()
        routed.append(sorted((r.batch_id, r.datastream_id or "") for r in got))
    assert routed == [[(1, "1"), (2, "")], [(3, ""), (4, "1")], [(2, "2"), (3, "2"), (5, "")]]
    assert latest_snapshot(spark, f"{out}/registry").count() == 2
