"""Chunked ordered scans equal one ordered pass per key, also with a dominant key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from obsrelay.operators.sequences import previous_values, running_count, running_max_before
from obsrelay.session import prepare


def frame(spark):
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        key = "hot" if i % 3 else f"k{rng.randrange(40)}"
        rows.append((key, i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=rng.randrange(10**6)), rng.random() < 0.3))
    return prepare(spark).createDataFrame(rows, "key string, seq long, ts timestamp, flag boolean")


def test_previous_values_across_chunks(spark):
    df = frame(spark)
    w = Window.partitionBy("key").orderBy("seq")
    want = sorted(df.select("key", "seq", F.lag("ts").over(w).alias("p")).collect())
    got = sorted(previous_values(df, ["key"], ["seq"], ["ts"], n=13).select("key", "seq", F.col("prev_ts").alias("p")).collect())
    assert got == want


def test_running_max_and_count_across_chunks(spark):
    df = frame(spark)
    before = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want_max = sorted(df.select("key", "seq", F.max("ts").over(before).alias("m")).collect())
    got_max = sorted(running_max_before(df, ["key"], ["seq"], "ts", n=11).select("key", "seq", F.col("max_before").alias("m")).collect())
    assert got_max == want_max
    want_n = sorted(df.select("key", "seq", F.sum(F.col("flag").cast("long")).over(upto).alias("n")).collect())
    got_n = sorted(running_count(df, ["key"], ["seq"], F.col("flag"), "n", n=7).select("key", "seq", "n").collect())
    assert got_n == want_n


def test_a_dominant_key_is_cut_into_balanced_chunks(spark):
    from obsrelay.operators.sequences import CHUNK, _chunks

    df = frame(spark)
    chunked = _chunks(df, ["key"], ["seq"], 8)
    hot = chunked.filter(F.col("key") == "hot").groupBy(CHUNK).count().collect()
    per_chunk = chunked.groupBy(CHUNK).count().collect()
    assert len(hot) >= 4
    assert max(r["count"] for r in per_chunk) <= 2 * df.count() / 8
