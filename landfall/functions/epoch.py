"""Validation of a text field that should hold epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z, the
# range of four-digit years that a yyyyMMdd day key can express.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

_DIGITS = r"^-?[0-9]++\z"


def placeable(ms: str | Column) -> Column:
    """Whether a typed epoch millisecond exists and has a ``yyyyMMdd`` day."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.coalesce(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.lit(False))


def epoch_field_check(token: Column, line: Column | None = None) -> tuple[Column, Column]:
    """Return ``(ms, reason)`` for a field that should be epoch milliseconds.

    ``ms`` is the value when the field is an optional minus sign and ASCII digits
    within [MIN_EPOCH_MS, MAX_EPOCH_MS], else NULL. ``reason`` is NULL for a valid
    field, ``''`` when ``line`` is empty, ``missing`` when the field does not exist,
    ``out_of_range`` for digits outside the range (also beyond 64 bits) and
    ``not_a_number`` for anything else, an empty field included.
    """
    is_digits = token.rlike(_DIGITS)
    value = F.when(is_digits, token.try_cast("bigint"))
    in_range = value.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    ms = F.when(in_range, value)
    reason = (
        F.when(in_range, F.lit(None).cast("string"))
        .when(line == "" if line is not None else F.lit(False), F.lit(""))
        .when(token.isNull(), F.lit("missing"))
        .when(is_digits, F.lit("out_of_range"))
        .otherwise(F.lit("not_a_number"))
    )
    return ms, reason
