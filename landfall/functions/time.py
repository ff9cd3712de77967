"""Epoch milliseconds to calendar keys, independent of the session time zone.

Day keys are computed on ``TIMESTAMP_NTZ`` values: the epoch offset is added to
the NTZ epoch, so the result is the UTC wall clock, and ``convert_timezone`` moves
it to another zone with that zone's historical offsets. Formatting an NTZ value
never consults the session zone, so ``dt`` values do not change with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_local(ms: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an epoch millisecond in zone ``tz``."""
    utc = F.timestamp_add("MILLISECOND", _col(ms), F.expr(_NTZ_EPOCH))
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def day_key(ms: Column | str, tz: str = "UTC", pattern: str = "yyyyMMdd") -> Column:
    """Calendar day of an epoch millisecond in ``tz``; milliseconds are truncated."""
    return F.date_format(epoch_ms_to_local(ms, tz), pattern)


def zoned_day_key(ms: Column | str, tz: str) -> Column:
    """``yyyyMMdd`` of an epoch millisecond shown in ``tz``."""
    return day_key(ms, tz, "yyyyMMdd")


def zoned_hour_key(ms: Column | str, tz: str, pattern: str = "yyyy-MM-dd--HH") -> Column:
    """Hourly bucket of an epoch millisecond in ``tz``, by default ``yyyy-MM-dd--HH``."""
    return F.date_format(epoch_ms_to_local(ms, tz), pattern)


def instant_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp column, higher precision truncated."""
    return F.unix_millis(_col(ts))


def midnight_ms(ms: Column | str) -> Column:
    """Epoch millisecond of the UTC midnight that starts the day of ``ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(86_400_000))


def processing_time_key(tz: str, pattern: str = "yyyyMMdd") -> Column:
    """Bucket of the current processing time in ``tz``, for layouts keyed by arrival.

    ``current_timestamp`` is fixed per micro-batch, so one batch lands in one bucket.
    """
    return F.date_format(epoch_ms_to_local(F.unix_millis(F.current_timestamp()), tz), pattern)
