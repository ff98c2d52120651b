"""Raw envelopes: JSON request bodies of the form ``{"readings": [reading, ...]}``.

An envelope is one row (``batch_id``, ``source``, ``received_at``, ``body``).
Its body is parsed once into VARIANT and classified:

* ``readings`` – a JSON object whose ``readings`` member is a non-empty array;
* ``empty`` – the same with an empty array;
* ``malformed`` – anything else: not JSON, cut off, not an object, or
  ``readings`` missing or not an array.

Extra top-level members are ignored.  Everything stays on the envelope's row
(no shuffle); elements are exposed with :func:`envelope_elements`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.functions.json import parse_json_text

SHAPE_READINGS = "readings"
SHAPE_EMPTY = "empty"
SHAPE_MALFORMED = "malformed"


def elements_of(body: Column) -> Column:
    """The ``readings`` array of a body as ``array<variant>``; null when malformed."""
    return F.try_variant_get(parse_json_text(body), "$.readings", "array<variant>")


def shape_of(elements: Column) -> Column:
    return (
        F.when(elements.isNull(), F.lit(SHAPE_MALFORMED))
        .when(F.size(elements) == 0, F.lit(SHAPE_EMPTY))
        .otherwise(F.lit(SHAPE_READINGS))
    )


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work every core when the input has fewer partitions.

    Large inputs already arrive in many file splits and are left alone; a
    small table stored as one row group would otherwise be parsed by a
    single task.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access plan the scan as it is.
        return df
    if parts < cores:
        return df.repartition(cores)
    return df


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Envelopes with ``elements`` (array<variant>), ``shape`` and ``n_readings`` added."""
    parsed = spread(envelopes).select("*", elements_of(F.col("body")).alias("elements"))
    elements = F.col("elements")
    return parsed.select(
        "*",
        shape_of(elements).alias("shape"),
        F.when(elements.isNotNull(), F.size(elements).cast("int")).alias("n_readings"),
    )


def read_envelopes(envelopes: DataFrame) -> DataFrame:
    """One row per envelope: its shape and the length of its readings array."""
    return parse_envelopes(envelopes).select("batch_id", "received_at", "shape", "n_readings")


def envelope_elements(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of every well-formed envelope, with its 0-based ``pos``.

    The outer explode followed by a filter on its own output keeps the
    optimizer from inferring a filter on the parsed body and pushing it
    below the repartition in :func:`spread`, which would parse every body a
    second time in the scan stage.
    """
    return (
        parsed.select("batch_id", *keep, F.posexplode_outer("elements").alias("pos", "element"))
        .filter(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )
