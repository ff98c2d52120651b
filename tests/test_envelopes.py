"""Envelope parsing, validation and gating against the plain-Python rules."""

import datetime as dt

import pytest

from obsrelay.operators import validation
from obsrelay.session import prepare
from obsrelay.sources.envelopes import read_envelopes
from tests import rules
from tests.conftest import data_dir


def envelopes(spark, bodies):
    rows = [(i, "bridge", dt.datetime(2026, 3, 5, 6, 20), body) for i, body in enumerate(bodies)]
    return prepare(spark).createDataFrame(rows, "batch_id bigint, source string, received_at timestamp, body string")


# A made-up pump reading for the tests.
READING = (
    '{"sensor_id": "blower-7-amps", "sensor_name": "Blower 7, motor current", "observed_property": "motor_current", '
    '"unit": "A", "value": 63.5, "timestamp": "2026-03-05T06:20:00Z"%s}'
)


def one(extra=""):
    return '{"readings": [' + READING % extra + "]}"


def test_shapes(spark):
    bodies = [
        '{"readings": []}', "{}", '{"readings": {}}', "not json", '{"readings": [1', "[1]",
        '  {"readings": [{}]}  ', '{"readings": [{"value": NaN}], "extra": 1}', '{"readings": null}',
    ]
    bodies += [one() + "\n" + one(), '{"readings": []} xyz', '{"readings": []}]', one(', "quality": "low, NaN, high", "x": NaN')]
    got = {r.batch_id: (r.shape, r.n_readings) for r in read_envelopes(envelopes(spark, bodies)).collect()}
    assert got == {
        0: ("empty", 0), 1: ("malformed", None), 2: ("malformed", None), 3: ("malformed", None),
        4: ("malformed", None), 5: ("malformed", None), 6: ("readings", 1), 7: ("readings", 1), 8: ("malformed", None),
        9: ("malformed", None), 10: ("malformed", None), 11: ("malformed", None), 12: ("readings", 1),
    }


@pytest.mark.parametrize(
    "extra,field,expected",
    [
        ("", "value", 63.5),
        (', "value": "1.5"', "value", 1.5),
        (', "value": "n/a"', "value", None),
        (', "value": "NaN"', "value", None),
        (', "value": true', "value", 1.0),
        (', "quality": null', "quality", None),
        (', "unknown": [1, 2]', "sensor_id", "blower-7-amps"),
        (', "sensor_id": 5', "sensor_id", None),
        (', "timestamp": "2026-03-05 08:20:00+02:00"', "timestamp", dt.datetime(2026, 3, 5, 6, 20)),
        (', "timestamp": 1772691600', "timestamp", dt.datetime(2026, 3, 5, 6, 20)),
        (', "timestamp": 1772691600000', "timestamp", dt.datetime(2026, 3, 5, 6, 20)),
        (', "timestamp": "yesterday"', "timestamp", None),
        (', "timestamp": "2026-03-05T08:20:00+0200"', "timestamp", dt.datetime(2026, 3, 5, 6, 20)),
        (', "timestamp": "2026-03-05T01:20:00-05"', "timestamp", dt.datetime(2026, 3, 5, 6, 20)),
        (', "timestamp": "2026-03-05T06:20:00.123456789Z"', "timestamp", dt.datetime(2026, 3, 5, 6, 20, 0, 123456)),
        (', "timestamp": "2026-03-05"', "timestamp", None),
        (', "timestamp": "2026-03-05T06:20:00.120Z"', "timestamp", dt.datetime(2026, 3, 5, 6, 20, 0, 120000)),
    ],
)
def test_field_rules(spark, extra, field, expected):
    (row,) = validation.validate_readings(envelopes(spark, [one(extra)])).collect()
    value = getattr(row, field)
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
    assert value == expected
    assert (expected is None) == (field in row.error_fields)


def test_text_that_only_looks_like_json_is_malformed(spark):
    # Made-up bodies as a sender prints them that forgets to encode its dictionary.
    printed = [one().replace('"', "'"), "{'readings': []}", '{"readings": [], \'x\': 1}', "{readings: []}"]
    env = envelopes(spark, [*printed, one(', "note": "it\'s fine"')])
    assert [r.shape for r in read_envelopes(env).orderBy("batch_id").collect()] == ["malformed"] * 4 + ["readings"]
    assert [r.batch_id for r in validation.accepted_readings(env).collect()] == [4]


def test_repeated_member_keeps_last_value(spark):
    body = one(', "value": 2, "value": 3')
    (row,) = validation.validate_readings(envelopes(spark, [body])).collect()
    assert row.value == 3.0 and row.error_fields == []


def test_bare_non_finite_number_fails_only_its_field(spark):
    body = '{"readings": [' + (READING % "").replace('"value": 63.5', '"value": NaN') + "]}"
    (row,) = validation.validate_readings(envelopes(spark, [body])).collect()
    assert row.error_fields == ["value"] and row.sensor_id == "blower-7-amps"


def test_defaults_apply_to_missing_not_to_present(spark):
    rows = validation.accepted_readings(envelopes(spark, [one(), one(', "quality": " good", "thing_name": ""')]))
    got = {r.batch_id: (r.quality, r.thing_name) for r in rows.collect()}
    assert got == {0: ("good", "Wastewater Treatment Demo"), 1: (" good", "")}


def test_row_option_drops_only_invalid_readings(spark):
    body = '{"readings": [' + READING % "" + "," + READING % ', "value": "n/a"' + "]}"
    env = envelopes(spark, [body])
    assert validation.accepted_readings(env).count() == 0
    assert validation.accepted_readings(env, on_invalid="row").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_rules_on_whole_table(spark, folder):
    env = prepare(spark).read.parquet(f"{data_dir(folder)}/envelopes.parquet")
    want = {}
    for batch_id, body in env.select("batch_id", "body").collect():
        for pos, element in enumerate(rules.parse_body(body) or []):
            want[(batch_id, pos)] = rules.check(element)
    got = {(r.batch_id, r.pos): r for r in validation.validate_readings(env).collect()}
    assert set(got) == set(want)
    for key, expected in want.items():
        row = got[key].asDict()
        if row["timestamp"] is not None:
            row["timestamp"] = row["timestamp"].replace(tzinfo=None)
        assert {k: row[k] for k in expected} == expected, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gate_and_quarantine_match_rules(spark, folder):
    env = prepare(spark).read.parquet(f"{data_dir(folder)}/envelopes.parquet")
    verdicts = rules.envelope_verdicts(env.select("batch_id", "body").collect())
    gates = {r.batch_id: r for r in validation.gate_batches(env).collect()}
    quarantine = {r.batch_id: r for r in validation.quarantine_envelopes(env).collect()}
    for batch_id, (shape, n, invalid) in verdicts.items():
        gate = gates[batch_id]
        accepted = shape != "malformed" and not invalid
        assert gate.accepted == accepted
        assert gate.n_readings == n
        assert gate.n_invalid == (None if invalid is None else len(invalid))
        if accepted:
            assert batch_id not in quarantine
        else:
            row = quarantine[batch_id]
            assert row.reason == ("malformed" if shape == "malformed" else "invalid_readings")
            assert row.invalid_positions == invalid


def test_forward_can_drop_only_invalid_readings(spark):
    from obsrelay.plans import delivery

    tables = data_dir("odd")
    whole = delivery.ingest_and_forward(spark, tables).count()
    rows_only = delivery.ingest_and_forward(spark, tables, on_invalid="row").count()
    valid = validation.validate_readings(prepare(spark).read.parquet(f"{tables}/envelopes.parquet"))
    assert rows_only == valid.filter("size(error_fields) = 0").count() >= whole
