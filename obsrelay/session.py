"""Session settings and the shared work folder.

Jobs pin the SQL session to UTC (hours, days and rendered times are UTC by
definition) and let a JSON object repeat a member, in which case the last
value wins, as Python's json module does.

Intermediate tables, receipts and stream checkpoints live under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  Only a local session
without one gets a private folder, created here.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}
_TABLES: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        key = id(spark.sparkContext)
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="obsrelay-")
            spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
        base = _LOCAL_DIRS[key]
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several later passes read as a table in the shared folder.

    The table is computed once, stored where every executor can read it
    (so it survives a lost executor) and read back, which cuts the lineage:
    later passes read the written rows instead of recomputing their
    shuffles.  Unlike an eager ``checkpoint()`` of an unpersisted frame, the
    input is computed only once.  The shuffle files go once the table is there.
    """
    spark = df.sparkSession
    path = run_path(spark, "tables")
    with shuffles_removed(spark):
        df.write.parquet(path)
    table = spark.read.parquet(path)
    _TABLES[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` returned, once no later pass reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_TABLES.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query that is built and run in this block."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "obsrelay", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name for one run of a job."""
    return work_path(spark, *parts, "run-" + uuid.uuid4().hex[:12])
