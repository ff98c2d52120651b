"""Plain-Python statements of the envelope and reading rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

TEXT = ("sensor_id", "sensor_name", "observed_property", "unit")
OPTIONAL = ("quality", "thing_name")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(?:\.(\d{1,6}))?(Z|z|[+-]\d{2}:\d{2})?$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def parse_body(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("readings"), list):
        return doc["readings"]
    return None


def parse_time(value):
    if isinstance(value, bool):
        return None, None
    if isinstance(value, (int, float)):
        if not math.isfinite(value):
            return None, None
        seconds = value / 1000 if abs(value) > 2e10 else value
        return EPOCH + dt.timedelta(microseconds=round(seconds * 1e6)), "Z"
    if not isinstance(value, str):
        return None, None
    m = ISO.match(value)
    if not m:
        return None, None
    fraction = (m.group(4) or "").ljust(6, "0")
    try:
        local = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}{m.group(3) or ':00'}.{fraction}", "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None, None
    offset = m.group(5)
    if offset is None:
        return local, None
    if offset in ("Z", "z"):
        return local, "Z"
    sign = -1 if offset[0] == "-" else 1
    shift = sign * (int(offset[1:3]) * 3600 + int(offset[4:6]) * 60)
    return local - dt.timedelta(seconds=shift), "Z" if shift == 0 else offset


def check(element) -> dict:
    e = element if isinstance(element, dict) else {}
    out, errors = {}, []
    for name in TEXT + OPTIONAL:
        if name not in e:
            out[name] = None
            if name in TEXT:
                errors.append(name)
        elif isinstance(e[name], str):
            out[name] = e[name]
        else:
            out[name] = None
            errors.append(name)
    v = e.get("value", None) if "value" in e else None
    number = None
    if isinstance(v, bool):
        number = float(v)
    elif isinstance(v, (int, float)):
        number = float(v)
    elif isinstance(v, str) and DECIMAL.match(v):
        number = float(v)
    if number is None or not math.isfinite(number):
        errors.append("value")
        number = None
    out["value"] = number
    ts, tz = parse_time(e.get("timestamp")) if "timestamp" in e else (None, None)
    if ts is None:
        errors.append("timestamp")
    out["timestamp"], out["tz"] = ts, tz
    out["error_fields"] = sorted(errors)
    return out


def envelope_verdicts(rows):
    """{batch_id: (shape, n_readings, invalid positions)} for (batch_id, body) rows."""
    verdicts = {}
    for batch_id, body in rows:
        elements = parse_body(body)
        if elements is None:
            verdicts[batch_id] = ("malformed", None, None)
            continue
        invalid = [i for i, e in enumerate(elements) if check(e)["error_fields"]]
        verdicts[batch_id] = ("readings" if elements else "empty", len(elements), invalid)
    return verdicts
