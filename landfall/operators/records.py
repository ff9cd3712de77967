"""Record-level transforms of the landing jobs: lines, time fields, parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.delimited import quoted_field, quoted_fields_reason, quoted_line_regex, unquote
from landfall.functions.epoch import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_field_check
from landfall.functions.text import decode_utf8, field, text_or_null, topic_line
from landfall.functions.time import day_key
from landfall.schemas import TIME_RECORDS

RECORD_KEY = ["topic", "partition", "offset"]


def with_line(records: DataFrame, payload: str = "value", column: str = "line") -> DataFrame:
    """Add the decoded text line of each message (one trailing line end removed)."""
    return records.withColumn(column, topic_line(F.col(payload)))


def with_text(records: DataFrame, payload: str = "value", column: str = "text") -> DataFrame:
    """Add the decoded payload, unchanged apart from invalid UTF-8 repair."""
    return records.withColumn(column, decode_utf8(F.col(payload)))


def with_time_field(lines: DataFrame, index: int, line: str = "line", tz: str = "UTC",
                    day: str = "dt", ms: str = "event_ms", reason: str = "reason",
                    sep: str = " ") -> DataFrame:
    """Check field ``index`` of each line (split at the literal ``sep``) as epoch milliseconds.

    Index 0 with a space reads the first token of a raw log line; index 2 with a
    comma reads the timestamp of an ``id,temperature,timestamp`` line.

    Adds ``ms`` (NULL when invalid), ``day`` (its calendar day in ``tz``, NULL when
    invalid) and ``reason`` (NULL when valid, else ``''``, ``missing``,
    ``out_of_range`` or ``not_a_number``). Units are never guessed.
    """
    value, why = epoch_field_check(field(F.col(line), index, sep), F.col(line))
    return (lines.withColumn(ms, value)
            .withColumn(day, day_key(F.col(ms), tz))
            .withColumn(reason, why))


def valid_times(lines: DataFrame, index: int, line: str = "line", tz: str = "UTC",
                keep: tuple[str, ...] = (), sep: str = " ") -> DataFrame:
    """Lines whose field ``index`` is valid epoch milliseconds, with ``event_ms`` and ``dt``.

    The same check as :func:`with_time_field`, kept to the valid rows through a
    zero-or-one explode so the check is evaluated once per line.
    """
    value, _ = epoch_field_check(field(F.col(line), index, sep), F.col(line))
    checked = lines.withColumn("_event_ms", value)
    ms = F.col("_event_ms")
    return zero_or_one(checked, ms.isNotNull(), [ms.alias("event_ms"), day_key(ms, tz).alias("dt")],
                       keep=keep)


def with_time_record_check(lines: DataFrame, line: str = "line", reason: str = "reason") -> DataFrame:
    """Add why a line is not a five-field quoted record (NULL when it is one)."""
    return lines.withColumn(reason, quoted_fields_reason(F.col(line), len(TIME_RECORDS.fields)))


def time_record_fields(line: Column) -> list[Column]:
    """The five string fields ``timestamp, record1..record4`` of an accepted line."""
    n = len(TIME_RECORDS.fields)
    return [quoted_field(line, i, n).alias(f.name) for i, f in enumerate(TIME_RECORDS.fields)]


def rejected(df: DataFrame, reason: str, cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose computed ``reason`` is not NULL, with ``cols``; the reason is evaluated once."""
    renamed = df.withColumnRenamed(reason, "_why")
    values = [F.col("_why" if c == reason else c).alias(c) for c in cols]
    return zero_or_one(renamed, F.col("_why").isNotNull(), values, keep)


def zero_or_one(df: DataFrame, accepted: Column, values: list[Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per input row for which ``accepted`` holds, carrying ``values``.

    The values are packed into a one-element array and exploded, so each is
    evaluated once per input row, and only when accepted. A plain filter next to
    a projection would let the optimizer copy the parsing expressions into the
    pushed-down predicate and evaluate them again.
    """
    packed = F.when(accepted, F.array(F.struct(*values)))
    return df.select(*[F.col(c) for c in keep], F.explode(packed).alias("_row")).select(*keep, "_row.*")


# Joins the captured fields of a matched line; lines that already hold it take the
# slower path that extracts each field with its own match.
_FIELD_JOIN = "\u0001"


def time_records(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines parsed into the declared five-string ``time_records`` schema.

    A line is accepted exactly when it matches the five-field regex. One
    ``regexp_replace`` both tests the match and joins the five captured fields with
    a separator byte, so a record is matched once instead of once per field.
    """
    n = len(TIME_RECORDS.fields)
    text = F.col(line)
    joined = F.regexp_replace(text, quoted_line_regex(n), _FIELD_JOIN.join(f"${i}" for i in range(1, n + 1)))
    with_parts = lines.withColumn("_parts", F.split(joined, _FIELD_JOIN, -1))
    plain = F.instr(text, _FIELD_JOIN) == 0
    parts = F.col("_parts")
    accepted = F.when(plain, F.size(parts) == n).otherwise(text.rlike(quoted_line_regex(n)))
    values = [F.when(plain, unquote(parts[i])).otherwise(quoted_field(text, i, n)).alias(f.name)
              for i, f in enumerate(TIME_RECORDS.fields)]
    return zero_or_one(with_parts, accepted, values, keep)


def time_record_rejects(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines the five-field parse rejects, with ``line`` and ``reason``."""
    checked = with_time_record_check(lines, line, "_reason")
    why = F.col("_reason")
    return zero_or_one(checked, why.isNotNull(), [F.col(line).alias(line), why.alias("reason")], keep)


_INT_DIGITS = r"^-?[0-9]++\z"


def _integer(text: Column, sql_type: str, low: int | None = None, high: int | None = None) -> Column:
    value = F.when(text.rlike(_INT_DIGITS), text.try_cast(sql_type))
    if low is not None:
        value = F.when(value.between(low, high), value)
    return value


def ad_data(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type parsed ``time_records`` as ``aId, tId, clientId, actionType, time``.

    A numeric field converts when it is an optional minus sign and ASCII digits
    within its type's range; ``time`` must also be a representable day. Records
    with any field that does not convert are left out (see :func:`ad_data_rejects`).
    """
    values, ok = _typed_ad_values()
    return zero_or_one(records, ok, values, keep)


def ad_data_rejects(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records whose numeric fields do not convert, with the first such field as ``reason``."""
    values, ok = _typed_ad_values()
    a_id, t_id, _, action, time = values
    reason = (F.when(time.isNull(), "bad_time").when(a_id.isNull(), "bad_aId")
              .when(t_id.isNull(), "bad_tId").when(action.isNull(), "bad_actionType"))
    fields = [F.col(f.name) for f in TIME_RECORDS.fields]
    return zero_or_one(records, ~ok, [*fields, reason.alias("reason")], keep)


def _typed_ad_values() -> tuple[list[Column], Column]:
    a_id = _integer(F.col("record1"), "int")
    t_id = _integer(F.col("record2"), "int")
    action = _integer(F.col("record4"), "int")
    time = _integer(F.col("timestamp"), "bigint", MIN_EPOCH_MS, MAX_EPOCH_MS)
    ok = a_id.isNotNull() & t_id.isNotNull() & action.isNotNull() & time.isNotNull()
    return [a_id.alias("aId"), t_id.alias("tId"), F.col("record3").alias("clientId"),
            action.alias("actionType"), time.alias("time")], ok


def reading_line(id_col: str = "id", temperature: str = "temperature", ts: str = "timestamp") -> Column:
    """``id,temperature,timestamp``: unquoted, numbers as the JVM writes them, NULL as ``null``."""
    return F.concat(text_or_null(F.col(id_col)), F.lit(","), text_or_null(F.col(temperature)),
                    F.lit(","), text_or_null(F.col(ts)))


def sensor_reading_text(id_col: str = "id", ts: str = "timestamp", temperature: str = "temperature") -> Column:
    """``SensorReading(id,timestamp,temperature)``, the record's own text form."""
    return F.concat(F.lit("SensorReading("), text_or_null(F.col(id_col)), F.lit(","),
                    text_or_null(F.col(ts)), F.lit(","), text_or_null(F.col(temperature)), F.lit(")"))


def delimited_line(cols: list[str], sep: str = ",") -> Column:
    """Columns joined by ``sep`` with no quoting; NULL becomes an empty part."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
