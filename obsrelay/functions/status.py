"""Outcome of an HTTP answer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_error_status(status: Column) -> Column:
    return status.between(400, 599)


def answered_ok(status: Column) -> Column:
    """A request succeeded: it got an answer and the status is not 4xx or 5xx."""
    return status.isNotNull() & ~is_error_status(status)


def receipt_ok(status: Column) -> Column:
    """``ok`` of a receipt: false for 4xx, 5xx and for a failed transport."""
    return F.coalesce(answered_ok(status), F.lit(False))


def first_chars(text: Column, n: int = 500) -> Column:
    """The first ``n`` characters (code points) of a text."""
    return F.substring(text, 1, n)
