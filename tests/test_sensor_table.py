"""Registration reads only batches that landed since the run before."""

import os

from pyspark.sql import functions as F

from obsrelay.plans import catalogue
from obsrelay.session import prepare, run_path
from tests.conftest import data_dir


def outcomes(df):
    return sorted(map(tuple, df.collect()))


def test_a_later_run_needs_only_the_new_batches(spark):
    source, base = data_dir("sf0.001"), run_path(spark, "test-sensor-table")
    readings = prepare(spark).read.parquet(f"{source}/readings.parquet")
    middle = readings.agg(F.expr("percentile_disc(0.5) within group (order by batch_id)")).first()[0]
    for part, rows in (("early", readings.where(F.col("batch_id") <= middle)), ("late", readings.where(F.col("batch_id") > middle))):
        rows.write.parquet(f"{base}/{part}/readings.parquet")
        os.symlink(f"{source}/registry.parquet", f"{base}/{part}/registry.parquet".removeprefix("file:"))
    kept = f"{base}/sensors"
    early = catalogue.register_catalogue(spark, f"{base}/early", sensors_path=kept)
    assert outcomes(early) == outcomes(catalogue.register_catalogue(spark, f"{base}/early"))
    # The early batches are not in this folder any more.
    late = catalogue.register_catalogue(spark, f"{base}/late", sensors_path=kept)
    assert outcomes(late) == outcomes(catalogue.register_catalogue(spark, source)) != outcomes(early)
    # Nothing new: the kept table answers.
    assert outcomes(catalogue.register_catalogue(spark, f"{base}/early", sensors_path=kept)) == outcomes(late)
