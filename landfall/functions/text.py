"""Text columns: payload decoding, line ends, space-split fields, number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload: Column | str) -> Column:
    """Bytes to text as UTF-8; each maximal invalid byte sequence becomes U+FFFD.

    Casting binary to string keeps the raw bytes; ``make_valid_utf8`` then repairs
    them in the JVM, so a bad record never fails the job.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def strip_line_end(text: Column | str) -> Column:
    r"""Remove one trailing CRLF, LF or CR; inner line breaks stay."""
    return F.regexp_replace(_col(text), r"(?:\r\n|\n|\r)\z", "")


def topic_line(payload: Column | str) -> Column:
    """The text line of a message: decoded payload without its line end."""
    return strip_line_end(decode_utf8(payload))


def fields(line: Column | str, sep: str = " ") -> Column:
    """Split at every occurrence of the literal ``sep``; empty fields are kept."""
    return F.split(_col(line), _quote_regex(sep), -1)


def field(line: Column | str, n: int, sep: str = " ") -> Column:
    """Field ``n`` (0-based) of the split line, or NULL when the line has fewer fields."""
    return F.get(fields(line, sep), n)


def nth_field(line: Column | str, n: int, sep: str = " ") -> Column:
    """Field ``n`` with trailing empty fields dropped first, as a plain string split does.

    Trailing empty fields come only from trailing separators, so they are removed
    before splitting; an empty line, or one made only of separators, has no fields.
    """
    line = _col(line)
    trimmed = F.regexp_replace(line, _quote_regex(sep) + r"++\z", "")
    token = F.get(F.split(trimmed, _quote_regex(sep), -1), n)
    if n == 0:
        return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(token)
    return token


def file_name(path: Column | str) -> Column:
    """What follows the last slash of a path, found from its end in one pass."""
    return F.substring_index(_col(path), "/", -1)


def number_text(value: Column | str) -> Column:
    """A number as the JVM writes it: ``60.0``, ``1.0E7``, ``1.0E-4``, ``NaN``, ``-Infinity``.

    Doubles are written as the shortest decimal that reads back as the same value,
    with at least one fraction digit, and in scientific form outside [1e-3, 1e7).
    Integers are written in decimal digits. NULL stays NULL.
    """
    return _col(value).cast("string")


def text_or_null(value: Column | str) -> Column:
    """Text of a value with NULL written as the word ``null``, for delimited lines."""
    return F.coalesce(number_text(value), F.lit("null"))


def _quote_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
