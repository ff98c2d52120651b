"""Jobs over raw envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.operators import profiles, validation
from obsrelay.operators.observations import document_columns, document_item
from obsrelay.session import prepare, run_path
from obsrelay.sources import envelopes as envelope_source
from obsrelay.sources.tables import read_table


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "envelopes")


def read_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every envelope as carrying readings, empty or malformed."""
    return envelope_source.read_envelopes(_envelopes(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every well-formed envelope, typed, with its failing fields."""
    return validation.validate_readings(_envelopes(spark, tables_dir))


def gate_batches(spark: SparkSession, tables_dir: str, reject_path: str | None = None) -> DataFrame:
    """Accept or reject each envelope as a whole; rejected envelopes go to a reject table.

    The verdicts are written once (to ``reject_path`` or a fresh folder under
    the shared checkpoint folder, with the rejects and their bodies in
    ``rejects``) and returned from the written table.
    """
    envelopes = _envelopes(spark, tables_dir)
    path = reject_path or run_path(spark, "gate")
    verdicts = validation.validate_envelopes(envelopes)
    verdicts.write.mode("errorifexists").parquet(f"{path}/verdicts")
    written = spark.read.parquet(f"{path}/verdicts")
    validation.rejects_with_bodies(written, envelopes).write.mode("errorifexists").parquet(f"{path}/rejects")
    return written.select("batch_id", "accepted", "n_readings", "n_invalid")


def quarantine_envelopes(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write rejected envelopes to a quarantine table and return it."""
    rejects = validation.quarantine_envelopes(_envelopes(spark, tables_dir))
    path = quarantine_path or run_path(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def bridge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending bridge: envelopes arrived, accepted, malformed and invalid."""
    return profiles.bridge_quality_report(validation.validate_envelopes(_envelopes(spark, tables_dir), "source"))


def validation_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading field: failing elements and spoiled envelopes."""
    return profiles.validation_error_summary(validation.validate_readings(_envelopes(spark, tables_dir)))


def resubmitted_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes repeating an earlier body exactly."""
    return profiles.resubmitted_envelopes(_envelopes(spark, tables_dir))


def future_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings stamped after their envelope arrived."""
    valid = validation.valid_elements(_envelopes(spark, tables_dir), "received_at")
    return profiles.future_timestamps(valid)


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bridge, measurement-to-arrival latency of valid readings."""
    valid = validation.valid_elements(_envelopes(spark, tables_dir), "source", "received_at")
    return profiles.ingest_latency(valid)


def preview_envelopes(envelopes: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Preview documents for accepted envelopes, empty ones included; nothing is sent.

    One pass: the checked elements are grouped per envelope, which gives the
    verdict and the ordered documents together.
    """
    rows = validation.apply_defaults(validation.checked_elements(envelopes), connector)
    present = F.col("pos").isNotNull()
    grouped = rows.groupBy("batch_id").agg(
        F.first("shape").alias("shape"),
        F.max(present & (F.size("error_fields") > 0)).alias("_spoiled"),
        F.array_sort(F.collect_list(F.when(present, document_item()))).alias("_items"),
    )
    accepted = grouped.filter((F.col("shape") != envelope_source.SHAPE_MALFORMED) & ~F.col("_spoiled"))
    return document_columns(accepted, connector)


def ingest_preview(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Preview, per accepted envelope, its readings and the observations that would be sent."""
    return preview_envelopes(_envelopes(spark, tables_dir), connector)
