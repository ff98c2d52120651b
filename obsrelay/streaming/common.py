"""Running stream jobs and keeping their results.

Stream jobs read landed tables as file streams and keep everything they need
across micro-batches in their checkpoint or in tables they write:

* micro-batch outputs go to ``{out}/epoch=N`` folders, overwritten when an
  epoch is replayed after a restart, so every epoch's output is written
  exactly once;
* running totals are folded into a new state snapshot per epoch, read from
  the latest earlier snapshot, so a replayed epoch recomputes the same
  snapshot;
* built-in streaming aggregations emit only the changed groups of each
  epoch; readers take the latest row per key.

``trigger(availableNow=True)`` processes what has landed and stops; the same
jobs run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"

# Spark's RocksDB-backed state store keeps large keyed state on local disk
# with checkpointed changelogs instead of executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Choose the RocksDB state store, unless the session has chosen one."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def epoch_path(base: str, epoch_id: int) -> str:
    return f"{base}/{EPOCH}={epoch_id}"


def write_epoch(df: DataFrame, base: str, epoch_id: int) -> None:
    """Write one micro-batch's output; a replay of the epoch overwrites it."""
    df.write.mode("overwrite").parquet(epoch_path(base, epoch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def finished_parts(spark: SparkSession, base: str, name: str = EPOCH) -> Iterator[int]:
    """Numbers n of the completed folders ``name=n`` under ``base``, largest first, each checked when it is asked for."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(base)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    for number in sorted((int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}=")), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}={number}", "_SUCCESS")):
            yield number


def epochs_written(spark: SparkSession, base: str) -> list[int]:
    """Epochs with a completed output folder under ``base``."""
    return sorted(finished_parts(spark, base))


def read_epochs(spark: SparkSession, base: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """Union of the written epochs (optionally only those before an epoch), with an ``epoch`` column."""
    epochs = [e for e in epochs_written(spark, base) if before is None or e < before]
    if not epochs:
        return None
    reader = spark.read.option("basePath", base)
    if schema:
        reader = reader.schema(schema + f", {EPOCH} bigint")
    return reader.parquet(*[epoch_path(base, e) for e in epochs])


def latest_snapshot(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The state snapshot written by the latest epoch (before ``before``)."""
    newest = next((e for e in finished_parts(spark, base) if before is None or e < before), None)
    return None if newest is None else spark.read.parquet(epoch_path(base, newest))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """From update-mode outputs of several epochs, the latest row of every key."""
    w = Window.partitionBy(*keys).orderBy(F.col(EPOCH).desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank", EPOCH)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything that has landed, then stop; resumes from ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
