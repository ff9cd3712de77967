"""Column expressions shared by the operators: text, time and field parsing.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from landfall.functions.text import (
    decode_utf8, strip_line_end, topic_line, fields, field, nth_field, number_text, text_or_null,
)
from landfall.functions.time import (
    epoch_ms_to_local, day_key, zoned_day_key, zoned_hour_key, instant_ms, midnight_ms,
    processing_time_key,
)
from landfall.functions.epoch import epoch_field_check, MIN_EPOCH_MS, MAX_EPOCH_MS
from landfall.functions.delimited import (
    quoted_fields_reason, quoted_field, unquote, QUOTED_FIVE,
)

__all__ = [
    "decode_utf8", "strip_line_end", "topic_line", "fields", "field", "nth_field", "number_text",
    "text_or_null", "epoch_ms_to_local", "day_key", "zoned_day_key", "zoned_hour_key", "instant_ms",
    "midnight_ms", "processing_time_key", "epoch_field_check", "MIN_EPOCH_MS", "MAX_EPOCH_MS", "quoted_fields_reason",
    "quoted_field", "unquote", "QUOTED_FIVE",
]
