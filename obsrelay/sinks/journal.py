"""Receipts that are safe while requests are still going out.

Spark keeps a task's output only if the whole job succeeds, which is too late
for requests that a server has already acted on.  A sending task therefore
writes its receipts itself, as small closed Parquet files in the shared
folder.  A task that is tried again, and a job that is started again on the
same folder, leave out what has a receipt.

A file is written under a hidden name and renamed, so readers see whole files
only.  Folders are laid out as ``run=<send>/task=<partition>``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REQUEST_KEY = ["_kind", "_key"]
_WAITING_BYTES = 16 * 1024 * 1024


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of the file system that Spark would take it from."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def open_folder(path: str):
    """pyarrow's file system for a qualified path, and the path in it."""
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri("s3:" + rest if scheme == "s3a" else path)


class TaskReceipts:
    """The receipts of one sending task.

    ``seconds`` is how long receipts may wait for their file; a worker that is
    killed loses the receipts of that time at most.  However fast the server
    answers, no more than some megabytes wait.
    """

    def __init__(self, folder: str, seconds: float):
        self.fs, self.path = open_folder(folder)
        self.seconds, self.waiting, self.size, self.since = seconds, [], 0, time.monotonic()

    def sent_before(self) -> set[tuple[str, str]]:
        """Requests that an earlier try of the task has receipts for."""
        from pyarrow import fs, parquet

        found = set()
        for file in self.fs.get_file_info(fs.FileSelector(self.path, allow_not_found=True)):
            if file.base_name.startswith("part-"):
                keys = parquet.read_table(file.path, columns=REQUEST_KEY, filesystem=self.fs, partitioning=None)
                found.update(zip(*(keys.column(name).to_pylist() for name in REQUEST_KEY), strict=True))
        return found

    def add(self, receipts) -> None:
        self.waiting.append(receipts)
        self.size += receipts.nbytes
        if self.size >= _WAITING_BYTES or time.monotonic() - self.since >= self.seconds:
            self.commit()

    def commit(self) -> None:
        import pyarrow as pa
        from pyarrow import parquet

        if self.waiting:
            name = f"{uuid.uuid4().hex}.parquet"
            self.fs.create_dir(self.path)
            parquet.write_table(pa.Table.from_batches(self.waiting), f"{self.path}/_{name}", filesystem=self.fs)
            self.fs.move(f"{self.path}/_{name}", f"{self.path}/part-{name}")
        self.waiting, self.size, self.since = [], 0, time.monotonic()

    def __enter__(self) -> "TaskReceipts":
        return self

    def __exit__(self, *failure) -> None:
        self.commit()


def read_journal(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All receipts under ``path``, none if nothing was ever sent."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
