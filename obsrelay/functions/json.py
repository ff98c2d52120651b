"""JSON text to VARIANT and back to typed scalars, as Column expressions.

Bodies are parsed once into Spark's VARIANT so that a missing member, an
explicit ``null`` and a value of the wrong JSON type stay distinguishable.
Two details follow Python's json module, which is what the senders use:

* bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens are numbers, so a body
  holding one is well formed;
* a repeated member keeps its last value (``spark.sql.variant.allowDuplicateKeys``,
  set by :func:`obsrelay.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closes the array that a text is parsed in; no sender's text holds it.
_END = "\\u0000end of text\\u0000"

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def strip_blanks(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null when the text as a whole is not one JSON value.

    Spark's parser stops after the first value.  The text is therefore parsed
    as the first of two array elements, so that a second document or stray
    text behind it shows.
    """
    framed = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<variant>",
        {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"},
    )
    closed = F.lit(_END.replace("\\u0000", "\0"))
    whole = F.filter(
        F.array(framed), lambda x: (F.size(x) == 2) & (F.try_variant_get(F.get(x, F.lit(1)), "$", "string") == closed)
    )
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def member(doc: Column, name: str) -> Column:
    """Raw VARIANT of an object member; SQL null when absent or not an object."""
    return F.variant_get(doc, f"$['{name}']", "variant")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return value.isNotNull() & F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return json_type(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    return json_type(value).rlike(_NUMBER_TYPE)


def is_object(value: Column) -> Column:
    return json_type(value).startswith("OBJECT")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def decimal_text(value: Column) -> Column:
    """A JSON number with a fraction as Python's ``str(float)`` shows it: ``12.50`` -> ``12.5``."""
    text = as_string(value)
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def scalar_text(value: Column, kind: Column | None = None) -> Column:
    """A JSON scalar as Python's ``str()`` shows it; null for null, objects and arrays.

    Strings stay as they are, integers keep their digits, numbers with a
    fraction drop trailing zeros (``12.5``, ``3.0``), numbers in exponent form
    use Spark's double rendering, booleans become ``True`` and ``False``.  ``kind`` is the value's ``schema_of_variant`` when already
    computed.
    """
    kind = json_type(value) if kind is None else kind
    return (
        F.when(kind == "STRING", as_string(value))
        .when(kind.rlike(_INTEGER_TYPE), as_string(value))
        .when(kind.startswith("DECIMAL"), decimal_text(value))
        .when(kind.rlike(_NUMBER_TYPE), as_double(value).cast("string"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), "True").otherwise("False"))
    )
