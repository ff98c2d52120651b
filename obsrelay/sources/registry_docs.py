"""Mapping documents: JSON objects ``{sensor_id: datastream_id}`` that seed the registry.

A document counts only when its body, trimmed of blanks, is a JSON object;
blank, malformed, array and scalar bodies give nothing.  Each member is a
pair, its value rendered as text the way Python's ``str`` shows it (strings
as they are, ``265``, ``12.5``, ``True``); null, object and array values give
no pair.  A member repeated inside one document keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.functions.json import is_object, parse_json_text, scalar_text


def read_registry_seed(docs: DataFrame) -> DataFrame:
    """One row per member of every counted document: (doc_id, sensor_id, datastream_id)."""
    parsed = docs.select("doc_id", "loaded_at", parse_json_text(F.col("body")).alias("doc"))
    members = parsed.filter(is_object(F.col("doc"))).select(
        "doc_id",
        "loaded_at",
        F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>")).alias("sensor_id", "value"),
    )
    return members.select(
        "doc_id", "loaded_at", "sensor_id", scalar_text(F.col("value")).alias("datastream_id")
    ).filter(F.col("datastream_id").isNotNull())


def seed_registry(docs: DataFrame) -> DataFrame:
    """One pair per sensor across documents: the latest loaded wins, then the larger doc_id."""
    pairs = read_registry_seed(docs)
    return (
        pairs.groupBy("sensor_id")
        .agg(F.max(F.struct("loaded_at", "doc_id", "datastream_id")).alias("_w"))
        .select("sensor_id", F.col("_w.datastream_id").alias("datastream_id"), F.col("_w.doc_id").alias("doc_id"))
    )


def as_registry_rows(seed: DataFrame, version: int = 0) -> DataFrame:
    """Seed pairs as registry log rows of the given version."""
    return seed.select("sensor_id", "datastream_id", F.lit(version).cast("long").alias("version"))
