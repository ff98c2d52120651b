"""Reading times: parsing what senders write, rendering what servers expect.

A reading keeps two columns for its time: ``timestamp``, the UTC instant, and
``tz``, the offset the sender wrote (``Z`` for any zero offset, ``+hh:mm`` or
``-hh:mm`` otherwise, null for a time without offset, which is read as UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsrelay.functions.json import as_double, as_string, is_number, is_string

# Epoch numbers above this magnitude are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10
# ISO 8601 date-time once the date/time separator is a space and the offset
# is '+hh:mm': optional seconds and a fraction of up to six digits.
_CLOCK_PATTERN = "yyyy-MM-dd HH:mm[:ss][.SSSSSS]XXX"


def tz_label(offset: Column) -> Column:
    """The ``tz`` column for an offset '+hh:mm': 'Z' for zero, else as given."""
    return F.when(offset.isNull(), F.lit(None).cast("string")).when(
        offset.isin("+00:00", "-00:00"), F.lit("Z")
    ).otherwise(offset)


def parse_iso_text(text: Column) -> tuple[Column, Column]:
    """(instant, tz) of ISO 8601 date-time text; both null when it is not valid.

    Accepts ``T`` or a space between date and time, optional seconds and
    fraction (cut to microseconds), and an offset of ``Z``, ``+hh:mm``,
    ``+hhmm`` or ``+hh``, or the same with ``-``; a time without offset is read
    as UTC.  Only fixed-position checks and one parse with a fixed pattern run
    per row.
    """
    n = F.length(text)
    last = F.substring(text, -1, 1)
    has_z = last.isin("Z", "z")
    tail = F.substring(text, -6, 6)
    has_offset = F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":")
    # Behind a clock time only: the end of a bare date looks the same.
    has_basic = (n > 15) & F.substring(text, -5, 1).isin("+", "-") & F.substring(text, -4, 4).rlike(r"^\d{4}$")
    has_hours = (n > 15) & F.substring(text, -3, 1).isin("+", "-") & F.substring(text, -2, 2).rlike(r"^\d{2}$")
    cut = F.when(has_z, 1).when(has_offset, 6).when(has_basic, 5).when(has_hours, 3).otherwise(0)
    body = text.substr(F.lit(1), n - cut)
    # 'yyyy-MM-ddTHH:mm:ss.SSSSSS' has 26 characters; finer digits are dropped.
    finer = (F.length(body) > 26) & F.substring(body, 20, 1).isin(".") & body.substr(F.lit(27), F.lit(64)).rlike(r"^\d+$")
    body = F.when(finer, F.substring(body, 1, 26)).otherwise(body)
    offset = (
        F.when(has_z, F.lit("+00:00"))
        .when(has_offset, tail)
        .when(has_basic, F.concat(F.substring(text, -5, 3), F.lit(":"), F.substring(text, -2, 2)))
        .when(has_hours, F.concat(F.substring(text, -3, 3), F.lit(":00")))
    )
    separator_ok = F.substring(body, 11, 1).isin("T", " ")
    clock = F.concat(
        F.substring(body, 1, 10), F.lit(" "), body.substr(F.lit(12), F.lit(64)), F.coalesce(offset, F.lit("+00:00"))
    )
    instant = F.when(separator_ok, F.try_to_timestamp(clock, F.lit(_CLOCK_PATTERN)))
    return instant, F.when(instant.isNotNull(), tz_label(offset))


def parse_epoch(number: Column) -> Column:
    """Instant of an epoch number: seconds, or milliseconds above 2e10 in magnitude."""
    micros = F.when(
        F.abs(number) > EPOCH_MILLIS_ABOVE, F.round(number * F.lit(1000.0))
    ).otherwise(F.round(number * F.lit(1_000_000.0)))
    finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
    return F.when(finite & (F.abs(micros) < F.lit(9.2e18)), F.timestamp_micros(micros.cast("long")))


def parse_json_time(value: Column) -> tuple[Column, Column]:
    """(instant, tz) of a JSON timestamp member given as VARIANT."""
    iso_instant, iso_tz = parse_iso_text(as_string(value))
    epoch_instant = parse_epoch(as_double(value))
    instant = F.when(is_string(value), iso_instant).when(is_number(value), epoch_instant)
    tz = F.when(is_string(value), iso_tz).when(is_number(value) & epoch_instant.isNotNull(), F.lit("Z"))
    return instant, tz


def _offset_seconds(tz: Column) -> Column:
    sign = F.when(F.substring(tz, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(tz, 2, 2).cast("int")
    minutes = F.substring(tz, 5, 2).cast("int")
    return F.when((tz.isNull()) | (tz == "Z"), F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))


def render_time(ts: Column, tz: Column) -> Column:
    """ISO 8601 text of an instant in its original offset, as sent in ``phenomenonTime``.

    Local clock time in the offset, ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and
    six digits of microseconds only when they are not zero, then ``Z`` for a
    zero offset, nothing for a time without offset, else the offset itself.
    The clock is computed from epoch microseconds and rendered in UTC (jobs
    pin the session zone with :func:`obsrelay.session.prepare`, and the zone
    is bound when the plan is analysed), so the text does not depend on the
    caller's time zone.
    """
    local_micros = F.unix_micros(ts) + _offset_seconds(tz).cast("long") * F.lit(1_000_000)
    local = F.timestamp_micros(local_micros)
    clock = F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.pmod(local_micros, F.lit(1_000_000))
    suffix = (
        F.when(tz.isNull(), F.lit(""))
        .when(tz.isin("Z", "+00:00", "-00:00"), F.lit("Z"))
        .otherwise(tz)
    )
    return F.when(
        ts.isNotNull(),
        F.concat(
            clock,
            F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(F.lit("")),
            suffix,
        ),
    )
