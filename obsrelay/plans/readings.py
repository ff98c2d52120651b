"""Jobs over typed readings (and the registry or rules where they need them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsrelay.config import Connector
from obsrelay.operators import checks, findings, observations, profiles, readings as reading_ops, sketches, timing
from obsrelay.operators.readings import distinct_readings
from obsrelay.operators.validation import apply_defaults as fill_defaults
from obsrelay.session import prepare
from obsrelay.sources.tables import read_table


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, tables_dir, name) for name in names]


def apply_defaults(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Typed readings with missing quality and asset name filled in."""
    (rows,) = _load(spark, tables_dir, "readings")
    return fill_defaults(distinct_readings(rows), connector)


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time as ISO 8601 text in its original offset."""
    (rows,) = _load(spark, tables_dir, "readings")
    return observations.normalize_timestamps(rows)


def observation_previews(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Every reading in the preview form of a standard observation."""
    (rows,) = _load(spark, tables_dir, "readings")
    return observations.observation_previews(rows, connector)


def observation_bodies(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """The body that would be sent for every routable reading."""
    rows, registry = _load(spark, tables_dir, "readings", "registry")
    return observations.observation_bodies(rows, registry, connector)


def preview_documents(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Per landed batch, its readings and preview payloads in order."""
    (rows,) = _load(spark, tables_dir, "readings")
    return observations.preview_documents(rows, connector)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per sensor, property and instant: the earliest landed."""
    (rows,) = _load(spark, tables_dir, "readings")
    return reading_ops.dedupe_readings(rows)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements submitted more than once for one instant."""
    (rows,) = _load(spark, tables_dir, "readings")
    return reading_ops.duplicate_readings(rows)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived after a newer measurement of their sensor."""
    (rows,) = _load(spark, tables_dir, "readings")
    return timing.late_readings(rows)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences longer than the allowed reporting interval."""
    rows, rules = _load(spark, tables_dir, "readings", "sensor_rules")
    return timing.reading_gaps(rows, rules)


def sensor_activity_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 900) -> DataFrame:
    """Activity sessions of every sensor."""
    (rows,) = _load(spark, tables_dir, "readings")
    return timing.sensor_activity_sessions(rows, gap_seconds)


def sensor_metadata_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's name and unit over time, as versions."""
    (rows,) = _load(spark, tables_dir, "readings")
    return timing.sensor_metadata_changes(rows)


def check_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each reading's unit is accepted for its property."""
    rows, rules = _load(spark, tables_dir, "readings", "sensor_rules")
    return checks.check_units(rows, rules)


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each reading's value is plausible for its property and unit."""
    rows, rules = _load(spark, tables_dir, "readings", "sensor_rules")
    return checks.check_ranges(rows, rules)


def unit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per property with volumes and rule coverage."""
    rows, rules = _load(spark, tables_dir, "readings", "sensor_rules")
    return profiles.unit_profile(rows, rules)


def quality_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how its readings are flagged."""
    (rows,) = _load(spark, tables_dir, "readings")
    return profiles.quality_flag_summary(rows)


def sensor_property_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors reporting several properties into one datastream."""
    (rows,) = _load(spark, tables_dir, "readings")
    return profiles.sensor_property_conflicts(rows)


def reading_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load profile per property and hour of measurement."""
    (rows,) = _load(spark, tables_dir, "readings")
    return profiles.reading_volume_hourly(rows)


def thing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors, properties and readings per monitored asset."""
    (rows,) = _load(spark, tables_dir, "readings")
    return profiles.thing_inventory(rows)


def sensor_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, span, latest name and routability of every sensor."""
    rows, registry = _load(spark, tables_dir, "readings", "registry")
    return profiles.sensor_inventory(rows, registry)


def batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, sensors, span, routable readings and landed copies per batch."""
    rows, registry = _load(spark, tables_dir, "readings", "registry")
    return profiles.batch_profile(rows, registry)


def approx_distinct_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sensors per asset and day."""
    (rows,) = _load(spark, tables_dir, "readings")
    return sketches.approx_distinct_sensors_daily(rows)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated low, median and high values of every series."""
    (rows,) = _load(spark, tables_dir, "readings")
    return sketches.approx_value_quantiles(rows)


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Sensors producing a large share of all readings."""
    (rows,) = _load(spark, tables_dir, "readings")
    return sketches.heavy_hitter_sensors(rows, share)


def hourly_sensor_values(spark: SparkSession, tables_dir: str, connector: Connector = Connector()) -> DataFrame:
    """Each sensor's measurements condensed to hourly values."""
    (rows,) = _load(spark, tables_dir, "readings")
    return profiles.hourly_sensor_values(rows, connector)


def sensor_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, what the checks of units, ranges, timing, repeats and delivery found."""
    rows, rules, responses = _load(spark, tables_dir, "readings", "sensor_rules", "responses")
    return findings.sensor_validation_report(rows, rules, responses)
