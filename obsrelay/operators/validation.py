"""Validating reading elements and gating envelopes.

A reading element must carry ``sensor_id``, ``sensor_name``,
``observed_property``, ``unit`` (JSON strings, empty allowed, never trimmed),
``value`` and ``timestamp``; ``quality`` and ``thing_name`` are optional
strings.  A field fails when it is required and missing, or – for any field –
when it is an explicit ``null`` or of the wrong type:

* ``value`` takes a number (the bare ``NaN``/``Infinity`` tokens included), a
  boolean (1.0 / 0.0) or text holding a decimal number, and must be finite;
* ``timestamp`` takes ISO 8601 date-time text or epoch seconds as a number
  (milliseconds above 2e10), which is read as UTC.

Unknown members are ignored; a non-object element fails every required field.
The check runs on exploded elements as a few narrow projections; verdicts
per envelope are then counted with a partial aggregation that collapses each
envelope inside its own task.

An envelope is accepted only when it is well formed and every element is
valid; an empty array is accepted.  Rejected envelopes go to a quarantine
table with their failing positions, so they can be corrected and resubmitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsrelay.config import Connector
from obsrelay.functions.json import (
    as_double,
    as_string,
    member,
)
from obsrelay.functions.time import parse_epoch, parse_iso_text, parse_json_time
from obsrelay.operators.registry import lookup_join
from obsrelay.sources.envelopes import SHAPE_MALFORMED, envelope_elements, parse_envelopes

TEXT_FIELDS = ("sensor_id", "sensor_name", "observed_property", "unit")
OPTIONAL_TEXT_FIELDS = ("quality", "thing_name")
# Reading fields in the order typed readings carry them.
READING_FIELDS = (
    "sensor_id",
    "sensor_name",
    "observed_property",
    "unit",
    "value",
    "timestamp",
    "tz",
    "quality",
    "thing_name",
)
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# Decimal number written as text, e.g. "1.5", " -2e3 ".
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


_ALL_TEXT = TEXT_FIELDS + OPTIONAL_TEXT_FIELDS


def check_elements(elements: DataFrame, element: str = "element") -> DataFrame:
    """Replace the VARIANT column ``element`` by typed reading fields and ``error_fields``.

    The check runs as three narrow projections: members and their JSON types
    are extracted once, then typed, then the failing fields are listed.  Each
    step keeps its inputs as columns so no expensive expression is evaluated
    twice.
    """
    others = [c for c in elements.columns if c != element]
    e = F.col(element)
    raw_names = _ALL_TEXT + ("value", "timestamp")
    extracted = elements.select(
        *others, *[member(e, name).alias(f"_raw_{name}") for name in raw_names]
    ).select(
        *others,
        *[F.col(f"_raw_{name}") for name in raw_names],
        *[F.schema_of_variant(F.col(f"_raw_{name}")).alias(f"_type_{name}") for name in raw_names],
    )
    typed_cols = []
    for name in _ALL_TEXT:
        raw, kind = F.col(f"_raw_{name}"), F.col(f"_type_{name}")
        typed_cols.append(F.when(kind == "STRING", as_string(raw)).alias(name))
        bad = raw.isNotNull() & F.coalesce(kind != "STRING", F.lit(True))
        fail = (raw.isNull() | bad) if name in TEXT_FIELDS else bad
        typed_cols.append(fail.alias(f"_fail_{name}"))
    raw_value, value_kind = F.col("_raw_value"), F.col("_type_value")
    value_text = as_string(raw_value)
    number = (
        F.when(value_kind.rlike(_NUMBER_KIND), as_double(raw_value))
        .when(value_kind == "BOOLEAN", F.when(F.try_variant_get(raw_value, "$", "boolean"), 1.0).otherwise(0.0))
        .when((value_kind == "STRING") & value_text.rlike(_DECIMAL_TEXT), F.trim(value_text).try_cast("double"))
    )
    raw_time, time_kind = F.col("_raw_timestamp"), F.col("_type_timestamp")
    typed = extracted.select(
        *others,
        *typed_cols,
        number.alias("_number"),
        F.when(time_kind == "STRING", as_string(raw_time)).alias("_time_text"),
        F.when(time_kind.rlike(_NUMBER_KIND), as_double(raw_time)).alias("_time_number"),
    )
    iso_instant, iso_tz = parse_iso_text(F.col("_time_text"))
    epoch_instant = parse_epoch(F.col("_time_number"))
    timed = typed.select(
        *others,
        *[F.col(c) for c in typed.columns if c not in others and not c.startswith("_time")],
        F.coalesce(iso_instant, epoch_instant).alias("timestamp"),
        F.when(iso_instant.isNotNull(), iso_tz).when(epoch_instant.isNotNull(), F.lit("Z")).alias("tz"),
    )
    value_ok = _finite(F.col("_number"))
    fails = {name: F.col(f"_fail_{name}") for name in _ALL_TEXT}
    fails["value"] = ~value_ok
    fails["timestamp"] = F.col("timestamp").isNull()
    errors = F.array_compact(F.array(*[F.when(fails[name], F.lit(name)) for name in sorted(fails)]))
    return timed.select(
        *others,
        *[
            (F.when(value_ok, F.col("_number")) if name == "value" else F.col(name)).alias(name)
            for name in READING_FIELDS
        ],
        errors.alias("error_fields"),
    )


def validate_readings(envelopes: DataFrame, *keep: str) -> DataFrame:
    """One typed row per element of every well-formed envelope, with ``error_fields``."""
    parsed = parse_envelopes(envelopes)
    return check_elements(envelope_elements(parsed, *keep))


def checked_elements(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Every envelope's checked elements in one pass, plus one row per envelope without elements.

    Columns: batch_id, ``keep``, shape, n_readings, pos (null on the row of a
    malformed or empty envelope), the typed reading fields and
    ``error_fields``.  This is the table the envelope verdicts, the quarantine
    and the accepted readings are all derived from.
    """
    parsed = parse_envelopes(envelopes)
    rows = parsed.select(
        "batch_id", *keep, "shape", "n_readings", F.posexplode_outer("elements").alias("pos", "element")
    ).withColumn("pos", F.col("pos").cast("int"))
    return check_elements(rows)


def envelope_verdicts(checked: DataFrame, *keep: str) -> DataFrame:
    """One verdict per envelope from :func:`checked_elements` output.

    The grouping is a partial aggregation: an envelope's rows come from one
    input row, so each task has already reduced them to one before the
    shuffle.
    """
    invalid = F.when(F.col("pos").isNotNull() & (F.size("error_fields") > 0), F.col("pos"))
    grouped = checked.groupBy("batch_id").agg(
        F.first("shape").alias("shape"),
        F.first("n_readings").alias("n_readings"),
        *[F.first(k).alias(k) for k in keep],
        F.array_sort(F.collect_list(invalid)).alias("invalid_positions"),
    )
    well_formed = F.col("shape") != SHAPE_MALFORMED
    return (
        grouped.withColumn("invalid_positions", F.when(well_formed, F.col("invalid_positions")))
        .withColumn("n_invalid", F.when(well_formed, F.size("invalid_positions").cast("int")))
        .withColumn("accepted", well_formed & (F.col("n_invalid") == 0))
    )


def validate_envelopes(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Envelopes with the verdict on their elements, one row each.

    Columns: batch_id, ``keep``, shape, n_readings, invalid_positions
    (0-based, ascending; null when malformed), n_invalid and accepted.
    """
    return envelope_verdicts(checked_elements(envelopes, *keep), *keep)


def rejects_with_bodies(verdicts: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Rejected envelopes with reason, failing positions, arrival time and body as received."""
    rejected = verdicts.filter(~F.col("accepted")).select(
        "batch_id",
        F.when(F.col("shape") == SHAPE_MALFORMED, F.lit("malformed")).otherwise(F.lit("invalid_readings")).alias("reason"),
        "n_invalid",
        "invalid_positions",
    )
    bodies = envelopes.select("batch_id", "received_at", "body")
    return lookup_join(bodies, rejected, "batch_id", "inner").select(
        "batch_id", "received_at", "reason", "n_invalid", "invalid_positions", "body"
    )


def accepted_rows(checked: DataFrame, verdicts: DataFrame, on_invalid: str = "envelope") -> DataFrame:
    """Typed rows of accepted envelopes (or, with ``on_invalid='row'``, every valid row)."""
    rows = checked.filter(F.col("pos").isNotNull())
    if on_invalid == "envelope":
        return rows.join(verdicts.filter("accepted").select("batch_id"), "batch_id", "left_semi")
    if on_invalid == "row":
        return rows.filter(F.size("error_fields") == 0)
    raise ValueError("on_invalid must be 'envelope' or 'row'")


def gate_batches(envelopes: DataFrame) -> DataFrame:
    """One verdict per envelope: accepted only when well formed with no invalid element."""
    checked = validate_envelopes(envelopes)
    return checked.select("batch_id", "accepted", "n_readings", "n_invalid")


def quarantine_envelopes(envelopes: DataFrame) -> DataFrame:
    """Rejected envelopes with reason, failing positions and the body as received."""
    return rejects_with_bodies(validate_envelopes(envelopes), envelopes)


def apply_defaults(readings: DataFrame, connector: Connector = Connector()) -> DataFrame:
    """Fill a missing quality and asset name with the connector's defaults.

    Only nulls are replaced; present values, empty text and odd spellings
    are kept exactly.
    """
    return readings.withColumn(
        "quality", F.coalesce(F.col("quality"), F.lit(connector.default_quality))
    ).withColumn("thing_name", F.coalesce(F.col("thing_name"), F.lit(connector.default_thing_name)))


def accepted_readings(
    envelopes: DataFrame,
    connector: Connector = Connector(),
    on_invalid: str = "envelope",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed readings of accepted envelopes with defaults applied.

    ``on_invalid='envelope'`` (default) rejects a whole envelope when any of
    its elements is invalid; ``on_invalid='row'`` keeps the valid elements of
    well-formed envelopes and drops only the invalid ones.  ``keep`` names
    envelope columns (``source``, ``received_at``) to carry along.  An
    envelope's verdict is a window over its own rows, which are bounded by
    one request body, so no second pass over the input is needed.
    """
    rows = validate_readings(envelopes, *keep)
    if on_invalid == "envelope":
        spoiled = F.max(F.size("error_fields") > 0).over(Window.partitionBy("batch_id"))
        rows = rows.withColumn("_spoiled", spoiled).filter(~F.col("_spoiled")).drop("_spoiled")
    elif on_invalid == "row":
        rows = rows.filter(F.size("error_fields") == 0)
    else:
        raise ValueError("on_invalid must be 'envelope' or 'row'")
    return apply_defaults(rows.drop("error_fields"), connector)


def valid_elements(envelopes: DataFrame, *keep: str) -> DataFrame:
    """Valid elements of well-formed envelopes, accepted or not."""
    return validate_readings(envelopes, *keep).filter(F.size("error_fields") == 0)


def element_has_error(element: Column) -> Column:
    """Whether one element fails any field rule; the same rules as :func:`check_elements`.

    A single expression over the VARIANT, for judging a whole envelope on its
    own row with ``exists`` (used where a join back to the envelope is not
    possible, as in streams).
    """
    failures = []
    for name in TEXT_FIELDS + OPTIONAL_TEXT_FIELDS:
        raw = member(element, name)
        wrong = F.schema_of_variant(raw) != "STRING"
        failures.append(raw.isNull() | wrong if name in TEXT_FIELDS else raw.isNotNull() & wrong)
    raw_value = member(element, "value")
    kind = F.schema_of_variant(raw_value)
    text = as_string(raw_value)
    number = (
        F.when(kind.rlike(_NUMBER_KIND), as_double(raw_value))
        .when(kind == "BOOLEAN", F.lit(0.0))
        .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )
    failures.append(~_finite(number))
    instant, _ = parse_json_time(member(element, "timestamp"))
    failures.append(instant.isNull())
    result = failures[0]
    for more in failures[1:]:
        result = result | more
    return result


def accepted_readings_by_row(
    envelopes: DataFrame, connector: Connector = Connector(), keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed readings of accepted envelopes, judging each envelope on its own row.

    Equivalent to :func:`accepted_readings` with ``on_invalid='envelope'``,
    but without a join, so it also runs on a streaming DataFrame.
    """
    parsed = parse_envelopes(envelopes)
    # No filter on the parsed body: it would move below a repartition and parse every body there too.
    valid = (F.col("shape") != SHAPE_MALFORMED) & ~F.exists("elements", element_has_error)
    accepted = parsed.withColumn("elements", F.when(valid, F.col("elements")))
    rows = check_elements(envelope_elements(accepted, *keep))
    return apply_defaults(rows.drop("error_fields"), connector)
