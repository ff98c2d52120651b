"""Reading the landed tables of a deployment folder.

A deployment folder holds one Parquet dataset per table (``envelopes``,
``readings``, ``registry``, ``registry_docs``, ``responses``,
``sensor_rules``).  Batch jobs read them with ``spark.read`` so that filters
and column pruning reach the scan; stream jobs read the same files with
``readStream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Open a table as a file stream; new files that land later are picked up.

    A table is either a single Parquet file or a folder of them; both are
    watched through their parent folder with a name filter.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, _, leaf = path.rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()
