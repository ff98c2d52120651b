"""Stream jobs end where the batch jobs are, across micro-batches and restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from obsrelay.plans import delivery, ingest, readings as reading_jobs, registry, responses, streams
from obsrelay.session import prepare, run_path
from tests.compare import norm
from tests.conftest import data_dir


def rows(df, drop=()):
    return sorted((tuple(norm(v) for v in r) for r in df.drop(*drop).collect()), key=repr)


def split_tables(spark, folder, table, parts=3):
    """A copy of the tables folder whose ``table`` is split into several files, landing one per trigger."""
    target = tempfile.mkdtemp(prefix="obsrelay-stream-")
    source = data_dir(folder)
    for name in ("envelopes", "readings", "registry", "registry_docs", "responses", "sensor_rules"):
        if name != table:
            shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    df = prepare(spark).read.parquet(f"{source}/{table}.parquet")
    df.repartition(parts).write.parquet(f"{target}/{table}.parquet")
    return target


@pytest.fixture(scope="module")
def env_tables(spark):
    return split_tables(spark, "odd", "envelopes")


def test_stream_forward_equals_batch_and_restart_sends_nothing(spark, env_tables):
    base = run_path(spark, "test-forward")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    first = streams.stream_forward(spark, env_tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    assert rows(first) == rows(delivery.ingest_and_forward(spark, env_tables))
    receipts = spark.read.parquet(f"{out}/receipts").count()
    again = streams.stream_forward(spark, env_tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    assert rows(again) == rows(first)
    assert spark.read.parquet(f"{out}/receipts").count() == receipts


def test_forward_passes_over_a_half_written_receipt_file(spark, env_tables):
    base = run_path(spark, "test-half-written")
    half = f"{base}/out/receipts/epoch=0/run=broken/task=0".removeprefix("file:")
    os.makedirs(half)
    with open(f"{half}/_half.parquet", "w") as file:
        file.write("PAR1")
    got = streams.stream_forward(spark, env_tables, out=f"{base}/out", checkpoint=f"{base}/checkpoint", files_per_trigger=1)
    assert rows(got) == rows(delivery.ingest_and_forward(spark, env_tables))


def test_forward_holds_readings_until_the_registry_has_rows(spark, env_tables):
    site = tempfile.mkdtemp(prefix="obsrelay-held-")
    for name in os.listdir(env_tables):
        os.symlink(f"{env_tables}/{name}", f"{site}/{name}")
    os.remove(f"{site}/registry.parquet")
    registry_rows = spark.read.parquet(f"{env_tables}/registry.parquet")
    registry_rows.limit(0).write.parquet(f"{site}/registry.parquet")
    base = run_path(spark, "test-held")
    places = {"out": f"{base}/out", "checkpoint": f"{base}/checkpoint"}
    assert streams.stream_forward(spark, site, **places).count() == 0
    assert spark.read.parquet(f"{base}/out/previews").count() > 0
    registry_rows.write.mode("append").parquet(f"{site}/registry.parquet")
    assert rows(streams.stream_forward(spark, site, **places)) == rows(delivery.ingest_and_forward(spark, env_tables))


def test_stream_preview_equals_batch(spark, env_tables):
    assert rows(streams.stream_preview(spark, env_tables, files_per_trigger=1)) == rows(ingest.ingest_preview(spark, env_tables))


def test_running_validation_counts_equal_batch(spark, env_tables):
    got = streams.stream_validation_errors(spark, env_tables, files_per_trigger=1)
    assert rows(got) == rows(ingest.validation_error_summary(spark, env_tables))


def test_latency_windows_equal_batch_per_hour(spark, env_tables):
    from obsrelay.operators import validation

    got = streams.stream_ingest_latency_windows(spark, env_tables, files_per_trigger=1)
    prepare(spark)
    valid = validation.valid_elements(spark.read.parquet(f"{env_tables}/envelopes.parquet"), "source", "received_at")
    latency = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    want = valid.groupBy("source", F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count("*").alias("n_readings"), F.avg(latency).alias("mean_latency"), F.max(latency).alias("max_latency")
    )
    assert rows(got.select(*want.columns)) == rows(want)
    assert got.agg(F.sum("n_readings")).first()[0] == ingest.ingest_latency(spark, env_tables).agg(F.sum("n_readings")).first()[0]


def test_last_seen_and_unmapped(spark, env_tables):
    seen = {r.sensor_id: r for r in streams.stream_sensor_last_seen(spark, env_tables, files_per_trigger=1).collect()}
    forwarded = delivery.ingest_and_forward(spark, env_tables)
    assert set(seen) == {r.sensor_id for r in forwarded.select("sensor_id").distinct().collect()}
    unmapped = {r.sensor_id: r.n_readings for r in streams.stream_unmapped_sensors(spark, env_tables, files_per_trigger=1).collect()}
    want = forwarded.filter(F.col("message").isNotNull()).groupBy("sensor_id").count().collect()
    assert unmapped == {r.sensor_id: r["count"] for r in want}


def test_dedupe_submissions_keeps_one_real_copy(spark, env_tables):
    got = streams.stream_dedupe_submissions(spark, env_tables, files_per_trigger=1)
    keys = ["sensor_id", "observed_property", "timestamp"]
    assert got.count() == got.select(*keys).distinct().count()
    accepted = delivery.ingest_and_forward(spark, env_tables)
    assert got.join(accepted.select("batch_id", "pos"), ["batch_id", "pos"]).count() == got.count()


def test_deliver_readings_stream_equals_report(spark):
    tables = split_tables(spark, "odd", "readings")
    got = streams.stream_deliver_readings(spark, tables, files_per_trigger=1)
    assert rows(got) == rows(delivery.delivery_report(spark, tables))


def test_success_rates_and_registry_streams(spark):
    tables = split_tables(spark, "odd", "responses")
    assert rows(streams.stream_success_rate_windows(spark, tables, files_per_trigger=1)) == rows(responses.delivery_success_rate_hourly(spark, tables))
    reg_tables = split_tables(spark, "odd", "registry")
    assert rows(streams.stream_registry_updates(spark, reg_tables, files_per_trigger=1)) == rows(registry.merge_registry(spark, reg_tables))


def test_gap_alerts_cover_batch_gaps_when_in_order(spark):
    tables = split_tables(spark, "sf0.001", "readings", parts=1)
    alerts = streams.stream_gap_alerts(spark, tables, files_per_trigger=1).drop("alert_epoch")
    assert rows(alerts.where("gap_end is not null")) == rows(reading_jobs.reading_gaps(spark, tables))


def test_a_sensor_that_stops_for_good_raises_one_alert(spark):
    # Made-up readings: "quiet" stops at 10:00, "busy" goes on in three further files.
    base = run_path(spark, "test-silence")
    rules = [("level", "m", 0.0, None, 600)]
    prepare(spark).createDataFrame(
        rules, "observed_property string, unit string, min_value double, max_value double, max_gap_seconds int"
    ).write.parquet(f"{base}/tables/sensor_rules.parquet")
    schema = "sensor_id string, observed_property string, timestamp timestamp"
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = None
    for sensors, minutes in ((("quiet", "busy"), 600), (("busy",), 609), (("busy",), 615), (("busy",), 620), (("quiet",), 622)):
        landed = [(s, "level", day + dt.timedelta(minutes=minutes)) for s in sensors]
        spark.createDataFrame(landed, schema).coalesce(1).write.mode("append").parquet(f"{base}/tables/readings.parquet")
        out = streams.stream_gap_alerts(spark, f"{base}/tables", out=f"{base}/out", checkpoint=f"{base}/checkpoint")
        found = [(r.sensor_id, r.gap_end is None, r.gap_seconds) for r in out.orderBy("alert_epoch").collect()]
        open_alert, end_alert = ("quiet", True, 900.0), ("quiet", False, 1320.0)
        assert found == {600: [], 609: [], 615: [open_alert], 620: [open_alert], 622: [open_alert, end_alert]}[minutes]


def test_preview_restart_neither_loses_nor_repeats(spark, env_tables):
    base = run_path(spark, "test-preview-restart")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    first = streams.stream_preview(spark, env_tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    again = streams.stream_preview(spark, env_tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    assert again.count() == again.select("batch_id").distinct().count() == first.count()


def test_deliver_restart_sends_nothing_again(spark):
    tables = split_tables(spark, "odd", "readings")
    base = run_path(spark, "test-deliver-restart")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    first = streams.stream_deliver_readings(spark, tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    receipts = spark.read.parquet(f"{out}/receipts").count()
    again = streams.stream_deliver_readings(spark, tables, out=out, checkpoint=checkpoint, files_per_trigger=1)
    assert rows(again) == rows(first)
    assert spark.read.parquet(f"{out}/receipts").count() == receipts


def test_delivered_keys_are_kept_on_disk(spark):
    provider = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    tables = split_tables(spark, "odd", "readings", parts=1)
    base = run_path(spark, "test-deliver-keys")
    spark.conf.unset(provider)
    streams.stream_deliver_readings(spark, tables, out=f"{base}/new", checkpoint=f"{base}/new-checkpoint")
    offsets = "\n".join(r.value for r in spark.read.text(f"{base}/new-checkpoint/offsets/0").collect())
    assert "RocksDBStateStoreProvider" in offsets

    # A stream that was begun with keys in memory goes on from its checkpoint, and its rows that land again are known.
    out, checkpoint = f"{base}/old", f"{base}/old-checkpoint"
    spark.conf.set(provider, in_memory)
    first = rows(streams.stream_deliver_readings(spark, tables, out=out, checkpoint=checkpoint))
    spark.conf.unset(provider)
    landed = spark.read.parquet(f"{tables}/readings.parquet").localCheckpoint()
    landed.write.mode("append").parquet(f"{tables}/readings.parquet")
    assert rows(streams.stream_deliver_readings(spark, tables, out=out, checkpoint=checkpoint)) == first


def test_forward_resumes_as_new_files_land(spark):
    import glob

    full = split_tables(spark, "odd", "envelopes")
    parts = sorted(glob.glob(f"{full}/envelopes.parquet/part-*.parquet"))
    landing = tempfile.mkdtemp(prefix="obsrelay-landing-")
    for name in ("readings", "registry", "registry_docs", "responses", "sensor_rules"):
        shutil.copyfile(f"{full}/{name}.parquet", f"{landing}/{name}.parquet")
    os.makedirs(f"{landing}/envelopes.parquet")
    base = run_path(spark, "test-forward-landing")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    shutil.copyfile(parts[0], f"{landing}/envelopes.parquet/{os.path.basename(parts[0])}")
    streams.stream_forward(spark, landing, out=out, checkpoint=checkpoint)
    for part in parts[1:]:
        shutil.copyfile(part, f"{landing}/envelopes.parquet/{os.path.basename(part)}")
    resumed = streams.stream_forward(spark, landing, out=out, checkpoint=checkpoint)
    assert rows(resumed) == rows(delivery.ingest_and_forward(spark, full))


def test_last_seen_equals_batch_aggregate(spark, env_tables):
    from obsrelay.operators import validation

    got = streams.stream_sensor_last_seen(spark, env_tables, files_per_trigger=1)
    prepare(spark)
    accepted = validation.accepted_readings(spark.read.parquet(f"{env_tables}/envelopes.parquet"), keep=("received_at",))
    want = accepted.groupBy("sensor_id").agg(
        F.max(F.struct("timestamp", "batch_id", "pos", "value")).alias("_l"),
        F.max("received_at").alias("last_received_at"),
        F.count("*").alias("n_readings"),
    ).select(
        "sensor_id", F.col("_l.timestamp").alias("last_time"), F.col("_l.value").alias("last_value"),
        "last_received_at", "n_readings",
    )
    assert rows(got.select(*want.columns)) == rows(want)
    keys = ["sensor_id", "observed_property", "timestamp"]
    deduped = streams.stream_dedupe_submissions(spark, env_tables, files_per_trigger=1)
    assert rows(deduped.select(*keys)) == rows(accepted.select(*keys).distinct())
