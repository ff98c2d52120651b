"""What the checks of a feed found, summed up per sensor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.operators.checks import CHECK_RANGES_SQL, CHECK_UNITS_SQL, check_ranges, check_units
from obsrelay.operators.responses import DELIVERY_COVERAGE_SQL, delivery_coverage
from obsrelay.operators.readings import DEDUPE_READINGS_SQL
from obsrelay.operators.timing import LATE_READINGS_SQL, READING_GAPS_SQL, late_readings, reading_gaps

FINDINGS = ("n_readings", "unit_failures", "range_failures", "late", "distinct_instants", "gaps", "delivered")


def sensor_validation_report(readings: DataFrame, rules: DataFrame, responses: DataFrame) -> DataFrame:
    """Per sensor, how many readings failed each check and how many were delivered.

    Every check is counted per sensor before the counts meet, so a sensor with
    a large share of the readings moves no more than a few rows.  A reading
    can count under several findings; a sensor without any has zeros.
    """

    def counted(rows: DataFrame, **findings: Column) -> DataFrame:
        sums = [F.count_if(findings[name]) if name in findings else F.lit(0).cast("long") for name in FINDINGS]
        return rows.groupBy("sensor_id").agg(*(n.alias(name) for n, name in zip(sums, FINDINGS, strict=True)))

    every = F.lit(True)
    parts = [
        counted(delivery_coverage(readings, responses), n_readings=every, delivered=F.col("state") == "delivered"),
        counted(check_units(readings, rules), unit_failures=~F.col("unit_ok")),
        counted(check_ranges(readings, rules), range_failures=~F.col("in_range")),
        counted(late_readings(readings), late=every),
        counted(readings.select("sensor_id", "observed_property", "timestamp").distinct(), distinct_instants=every),
        counted(reading_gaps(readings, rules), gaps=every),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return (
        together.groupBy("sensor_id")
        .agg(*(F.sum(name).alias(name) for name in FINDINGS))
        .select(
            "sensor_id",
            "n_readings",
            "unit_failures",
            "range_failures",
            "late",
            (F.col("n_readings") - F.col("distinct_instants")).alias("repeated"),
            "gaps",
            "delivered",
            (F.col("delivered") / F.col("n_readings")).alias("delivered_share"),
        )
    )


# The report stated in DuckDB SQL over the checks' own statements, for the tests.
SENSOR_VALIDATION_REPORT_SQL = f"""
WITH c AS ({DELIVERY_COVERAGE_SQL}),
u AS ({CHECK_UNITS_SQL}),
v AS ({CHECK_RANGES_SQL}),
l AS ({LATE_READINGS_SQL}),
k AS ({DEDUPE_READINGS_SQL}),
g AS ({READING_GAPS_SQL}),
s AS (SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (WHERE state = 'delivered') AS delivered FROM c GROUP BY sensor_id)
SELECT sensor_id, n_readings,
       (SELECT count(*) FROM u WHERE u.sensor_id = s.sensor_id AND NOT unit_ok) AS unit_failures,
       (SELECT count(*) FROM v WHERE v.sensor_id = s.sensor_id AND NOT in_range) AS range_failures,
       (SELECT count(*) FROM l WHERE l.sensor_id = s.sensor_id) AS late,
       n_readings - (SELECT count(*) FROM k WHERE k.sensor_id = s.sensor_id) AS repeated,
       (SELECT count(*) FROM g WHERE g.sensor_id = s.sensor_id) AS gaps,
       delivered, delivered / n_readings AS delivered_share
FROM s
"""
