"""Every job with a DuckDB statement of its result returns exactly the rows DuckDB computes."""

import pytest

from obsrelay.operators import catalogue, checks, findings, observations, profiles, readings, registry, responses, sketches, timing
from obsrelay.plans import catalogue as catalogue_jobs
from obsrelay.plans import delivery as delivery_jobs
from obsrelay.plans import readings as reading_jobs
from obsrelay.plans import recovery
from obsrelay.plans import registry as registry_jobs
from obsrelay.plans import responses as response_jobs
from obsrelay.plans import ingest as ingest_jobs
from obsrelay.sinks import delivery as delivery_sink
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir

CASES = {
    "merge_registry": (registry_jobs.merge_registry, registry.MERGE_REGISTRY_SQL),
    "registry_as_of": (registry_jobs.registry_as_of, registry.REGISTRY_AS_OF_SQL),
    "registry_conflicts": (registry_jobs.registry_conflicts, registry.REGISTRY_CONFLICTS_SQL),
    "shared_datastreams": (registry_jobs.shared_datastreams, registry.SHARED_DATASTREAMS_SQL),
    "orphan_registry_entries": (registry_jobs.orphan_registry_entries, registry.ORPHAN_REGISTRY_ENTRIES_SQL),
    "route_readings": (registry_jobs.route_readings, registry.ROUTE_READINGS_SQL),
    "unmapped_readings": (registry_jobs.unmapped_readings, registry.UNMAPPED_READINGS_SQL),
    "unregistered_sensors": (registry_jobs.unregistered_sensors, registry.UNREGISTERED_SENSORS_SQL),
    "apply_defaults": (reading_jobs.apply_defaults, readings.APPLY_DEFAULTS_SQL),
    "dedupe_readings": (reading_jobs.dedupe_readings, readings.DEDUPE_READINGS_SQL),
    "duplicate_readings": (reading_jobs.duplicate_readings, readings.DUPLICATE_READINGS_SQL),
    "check_units": (reading_jobs.check_units, checks.CHECK_UNITS_SQL),
    "check_ranges": (reading_jobs.check_ranges, checks.CHECK_RANGES_SQL),
    "sensor_inventory": (reading_jobs.sensor_inventory, profiles.SENSOR_INVENTORY_SQL),
    "thing_inventory": (reading_jobs.thing_inventory, profiles.THING_INVENTORY_SQL),
    "reading_volume_hourly": (reading_jobs.reading_volume_hourly, profiles.READING_VOLUME_HOURLY_SQL),
    "batch_profile": (reading_jobs.batch_profile, profiles.BATCH_PROFILE_SQL),
    "quality_flag_summary": (reading_jobs.quality_flag_summary, profiles.QUALITY_FLAG_SUMMARY_SQL),
    "sensor_property_conflicts": (reading_jobs.sensor_property_conflicts, profiles.SENSOR_PROPERTY_CONFLICTS_SQL),
    "unit_profile": (reading_jobs.unit_profile, profiles.UNIT_PROFILE_SQL),
    "resubmitted_envelopes": (ingest_jobs.resubmitted_envelopes, profiles.RESUBMITTED_ENVELOPES_SQL),
    "late_readings": (reading_jobs.late_readings, timing.LATE_READINGS_SQL),
    "reading_gaps": (reading_jobs.reading_gaps, timing.READING_GAPS_SQL),
    "sensor_activity_sessions": (reading_jobs.sensor_activity_sessions, timing.SENSOR_ACTIVITY_SESSIONS_SQL),
    "sensor_metadata_changes": (reading_jobs.sensor_metadata_changes, timing.SENSOR_METADATA_CHANGES_SQL),
    "heavy_hitter_sensors": (reading_jobs.heavy_hitter_sensors, sketches.HEAVY_HITTER_SENSORS_SQL),
    "resolve_entity_ids": (response_jobs.resolve_entity_ids, responses.RESOLVE_ENTITY_IDS_SQL),
    "entity_id_maps": (response_jobs.entity_id_maps, responses.ENTITY_ID_MAPS_SQL),
    "shape_receipts": (response_jobs.shape_receipts, responses.SHAPE_RECEIPTS_SQL),
    "latest_response_per_key": (response_jobs.latest_response_per_key, responses.LATEST_RESPONSE_PER_KEY_SQL),
    "delivery_coverage": (response_jobs.delivery_coverage, responses.DELIVERY_COVERAGE_SQL),
    "delivery_failures_by_status": (response_jobs.delivery_failures_by_status, responses.DELIVERY_FAILURES_BY_STATUS_SQL),
    "delivery_success_rate_hourly": (response_jobs.delivery_success_rate_hourly, responses.DELIVERY_SUCCESS_RATE_HOURLY_SQL),
    "normalize_timestamps": (reading_jobs.normalize_timestamps, observations.NORMALIZE_TIMESTAMPS_SQL),
    "observation_previews": (reading_jobs.observation_previews, observations.OBSERVATION_PREVIEWS_SQL),
    "thing_entities": (catalogue_jobs.thing_entities, catalogue.THING_ENTITIES_SQL),
    "sensor_entities": (catalogue_jobs.sensor_entities, catalogue.SENSOR_ENTITIES_SQL),
    "datastream_entities": (catalogue_jobs.datastream_entities, catalogue.DATASTREAM_ENTITIES_SQL),
    "observed_property_entities": (catalogue_jobs.observed_property_entities, catalogue.OBSERVED_PROPERTY_ENTITIES_SQL),
    "deliver_observations": (delivery_jobs.deliver_observations, delivery_sink.DELIVERED_RECEIPTS_SQL),
    "delivery_report": (delivery_jobs.delivery_report, delivery_sink.DELIVERY_REPORT_SQL),
    "delivery_summary": (delivery_jobs.delivery_summary, delivery_sink.DELIVERY_SUMMARY_SQL),
    "consolidate_datastreams": (delivery_jobs.consolidate_datastreams, delivery_sink.CONSOLIDATED_RECEIPTS_SQL),
    "publish_observations": (response_jobs.publish_observations, responses.PUBLISHED_OBSERVATIONS_SQL),
    "hourly_sensor_values": (reading_jobs.hourly_sensor_values, profiles.HOURLY_SENSOR_VALUES_SQL),
    "sensor_validation_report": (reading_jobs.sensor_validation_report, findings.SENSOR_VALIDATION_REPORT_SQL),
    "recover_registry": (recovery.recover_registry, recovery.RECOVERED_IDS_SQL),
    "work_off_retry_queue": (recovery.work_off_retry_queue, recovery.RETRY_QUEUE_SQL),
    "retry_until_delivered": (delivery_jobs.retry_until_delivered, delivery_sink.RETRY_UNTIL_DELIVERED_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables), sql, df.columns)
    assert got == want, diff(got, want)
