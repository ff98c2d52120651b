"""The registry versions that registration runs append, safe for several runs at once.

A log is a folder with one ``version=N`` folder per run.  A run first claims
its number by creating a file that only one run can create, so two runs never
write the same version or into the same folder, and neither loses ids.  Once
many versions have piled up, their current map is written as a snapshot;
readers take the newest snapshot and the versions that it doesn't include.

The claim relies on the file system: HDFS, local disks and object stores with
conditional writes create a file for one run only.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.operators.registry import merge_registry
from obsrelay.streaming.common import finished_parts

_ROWS = "sensor_id string, datastream_id string"
_VERSION = "version"


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if somebody else has."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path.getParent())
    if fs.getScheme() == "file":
        # Hadoop looks for a local file before it creates one, which two runs can do at once.
        return jvm.java.io.File(fs.makeQualified(hadoop_path).toUri()).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


class RegistryLog:
    """The log in one folder; ``snapshot_after`` is how many versions pile up before they are merged."""

    def __init__(self, spark: SparkSession, path: str, snapshot_after: int = 50):
        self.spark, self.path, self.snapshot_after = spark, path, snapshot_after

    def _versions(self) -> set[int]:
        return set(finished_parts(self.spark, self.path, _VERSION))

    def _snapshot(self) -> tuple[str | None, set[int]]:
        """The newest snapshot's folder and the versions it includes."""
        number = next(iter(finished_parts(self.spark, f"{self.path}/_snapshots", "number")), None)
        if number is None:
            return None, set()
        folder = f"{self.path}/_snapshots/number={number}"
        return folder, {r.included for r in self.spark.read.parquet(f"{folder}/_versions").collect()}

    def rows(self) -> DataFrame:
        """(sensor_id, datastream_id, version) of all runs, those of a snapshot merged."""
        folder, included = self._snapshot()
        schema = f"{_ROWS}, {_VERSION} bigint"
        parts = [] if folder is None else [self.spark.read.schema(schema).parquet(folder)]
        later = sorted(self._versions() - included)
        if later:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            parts.append(reader.parquet(*(f"{self.path}/{_VERSION}={v}" for v in later)))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def claim(self, after: int) -> int:
        """A version number above ``after`` that belongs to this run alone."""
        version = max([after, *self._versions()]) + 1
        while not create_once(self.spark, f"{self.path}/_claims/{version}"):
            version += 1
        return version

    def append(self, ids: DataFrame, after: int) -> DataFrame:
        """Write (sensor_id, datastream_id) as a new version above ``after`` and return its rows."""
        version = self.claim(after)
        folder = f"{self.path}/{_VERSION}={version}"
        ids.select("sensor_id", "datastream_id").write.parquet(folder)
        if len(self._versions() - self._snapshot()[1]) >= self.snapshot_after:
            self._merge()
        return self.spark.read.schema(_ROWS).parquet(folder).withColumn(_VERSION, F.lit(version).cast("bigint"))

    def _merge(self) -> None:
        """Write the current map as a snapshot; a run that comes second leaves it to the first."""
        versions = sorted(self._versions())
        if create_once(self.spark, f"{self.path}/_snapshots/_claims/{len(versions)}"):
            folder = f"{self.path}/_snapshots/number={len(versions)}"
            merged = merge_registry(self.rows())
            self.spark.createDataFrame([(v,) for v in versions], "included bigint").write.parquet(f"{folder}/_versions")
            merged.write.mode("append").parquet(folder)


def with_log(registry: DataFrame, log: RegistryLog | None) -> DataFrame:
    """The landed registry together with what earlier runs appended to the log."""
    landed = registry.select("sensor_id", "datastream_id", _VERSION)
    return landed if log is None else landed.unionByName(log.rows())
