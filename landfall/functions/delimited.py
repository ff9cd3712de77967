"""Space-separated records with ``'`` quoting, as the ad topic writes them.

A field that starts with ``'`` is quoted: it runs to the next ``'`` that is not
doubled, may hold spaces, and ``''`` inside stands for one ``'``. Its closing quote
must be followed by a space or the end of the line. Other fields are verbatim.

Parsing is done with Java regular expressions in the JVM. All repetitions are
possessive, so matching never backtracks through a long field and cannot exhaust
a task's stack on client ids thousands of characters long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"'(?:[^']++|'')*+'"
_FIELD = rf"({_QUOTED}|[^' ][^ ]*+|)"


def quoted_line_regex(n_fields: int) -> str:
    """A regex matching a whole line of exactly ``n_fields`` fields, one group each."""
    return "^" + " ".join([_FIELD] * n_fields) + r"\z"


QUOTED_FIVE = quoted_line_regex(5)

# A quoted field in field position: after the line start or a space, closed by a
# quote that is followed by a space or the line end.
_QUOTED_IN_PLACE = rf"(?<=^| ){_QUOTED}(?= |\z)"
_OPEN_QUOTE_AT_FIELD_START = r"(?:^| )'"


def quoted_fields_reason(line: Column, n_fields: int) -> Column:
    """Why ``line`` is not a record of ``n_fields`` quoted fields, or NULL when it is.

    ``''`` for an empty line, ``bad_quote`` when a quoted field is not closed or its
    closing quote is followed by something other than a space or the line end, and
    ``field_count`` when the line splits into another number of fields.
    """
    masked = F.regexp_replace(line, _QUOTED_IN_PLACE, "Q")
    count = F.size(F.split(masked, " ", -1))
    return (
        F.when(line == "", F.lit(""))
        .when(masked.rlike(_OPEN_QUOTE_AT_FIELD_START), F.lit("bad_quote"))
        .when(count != n_fields, F.lit("field_count"))
        .otherwise(F.lit(None).cast("string"))
    )


def unquote(raw: Column) -> Column:
    """The value of one raw field: quotes removed and ``''`` turned into ``'``."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), "''", "'")
    return F.when(raw.startswith("'"), inner).otherwise(raw)


def quoted_field(line: Column, index: int, n_fields: int = 5) -> Column:
    """Field ``index`` (0-based) of a line of ``n_fields`` quoted fields, unquoted."""
    raw = F.regexp_extract(line, quoted_line_regex(n_fields), index + 1)
    return unquote(raw)
