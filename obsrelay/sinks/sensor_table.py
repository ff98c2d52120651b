"""The last reading of every sensor, kept between runs so that each reads only what has landed since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.operators.catalogue import CATALOGUE_FIELDS
from obsrelay.session import materialize
from obsrelay.streaming.common import finished_parts

_MARK = "upto"


def last_readings(readings: DataFrame, path: str) -> DataFrame:
    """Per sensor the batch_id, pos and catalogue fields of its last reading, up to the newest landed batch.

    The table under ``path`` holds one folder per run, named for the newest
    batch in it.  Only later batches are read from ``readings``; batch ids are
    taken to grow as batches land.
    """
    spark = readings.sparkSession
    columns = ["batch_id", "pos", *CATALOGUE_FIELDS]
    rows = readings.select("sensor_id", *columns)
    mark = next(iter(finished_parts(spark, path, _MARK)), None)
    if mark is not None:
        kept = spark.read.parquet(f"{path}/{_MARK}={mark}")
        rows = rows.where(F.col("batch_id") > mark).unionByName(kept)
    last = materialize(rows.groupBy("sensor_id").agg(F.max(F.struct(*columns)).alias("last")).select("sensor_id", "last.*"))
    newest = last.agg(F.max("batch_id")).first()[0]
    if newest is not None and newest != mark:
        last.write.mode("overwrite").parquet(f"{path}/{_MARK}={newest}")
    return last
