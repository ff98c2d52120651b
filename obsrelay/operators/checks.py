"""Plausibility checks against the sensor rules table.

``sensor_rules`` holds the accepted units, value ranges and longest normal
silence per observed property.  It is a small table of fixed size (a handful
of rows per property, independent of the feed volume); it joins through the
size-checked broadcast of :func:`obsrelay.operators.registry.lookup_join`.  Matching is exact: case and blanks count, units are never
converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsrelay.operators.readings import distinct_readings
from obsrelay.operators.registry import lookup_join


def _rules(rules: DataFrame) -> DataFrame:
    return rules.dropDuplicates(["observed_property", "unit"])


def check_units(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether each reading's unit is one the rules accept for its property.

    True for an accepted unit, false when the property has rules but none
    with that unit, null when no rule names the property.
    """
    pairs = _rules(rules).select("observed_property", "unit", F.lit(True).alias("_pair"))
    properties = rules.select("observed_property").distinct().withColumn("_known", F.lit(True))
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "unit"))
    joined = lookup_join(lookup_join(rows, pairs, ["observed_property", "unit"], "left"), properties, "observed_property", "left")
    unit_ok = F.when(F.col("_pair"), F.lit(True)).when(F.col("_known"), F.lit(False))
    return joined.select("batch_id", "pos", "sensor_id", "observed_property", "unit", unit_ok.alias("unit_ok"))


def check_ranges(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether each reading's value lies in the plausible range of its (property, unit)."""
    bounds = _rules(rules).select("observed_property", "unit", "min_value", "max_value")
    rows = distinct_readings(readings.select("batch_id", "pos", "sensor_id", "observed_property", "unit", "value"))
    joined = lookup_join(rows, bounds, ["observed_property", "unit"], "inner")
    in_range = (F.col("min_value") <= F.col("value")) & (
        F.col("max_value").isNull() | (F.col("value") <= F.col("max_value"))
    )
    return joined.select("batch_id", "pos", "sensor_id", "value", "min_value", "max_value", in_range.alias("in_range"))


def gap_thresholds(rules: DataFrame) -> DataFrame:
    """Per observed property, the smallest allowed silence in seconds."""
    return (
        rules.filter(F.col("max_gap_seconds").isNotNull())
        .groupBy("observed_property")
        .agg(F.min("max_gap_seconds").alias("threshold_seconds"))
    )


# The rule checks' results stated in DuckDB SQL, for the tests.
CHECK_UNITS_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property, unit FROM readings)
SELECT batch_id, pos, sensor_id, observed_property, unit,
       CASE WHEN EXISTS (SELECT 1 FROM sensor_rules s WHERE s.observed_property = r.observed_property AND s.unit = r.unit) THEN true
            WHEN EXISTS (SELECT 1 FROM sensor_rules s WHERE s.observed_property = r.observed_property) THEN false
       END AS unit_ok
FROM r
"""

CHECK_RANGES_SQL = """
WITH r AS (SELECT DISTINCT batch_id, pos, sensor_id, observed_property, unit, value FROM readings),
     s AS (SELECT DISTINCT observed_property, unit, min_value, max_value FROM sensor_rules)
SELECT batch_id, pos, sensor_id, value, min_value, max_value,
       min_value <= value AND (max_value IS NULL OR value <= max_value) AS in_range
FROM r JOIN s USING (observed_property, unit)
"""
