"""Declared schemas of the landing inputs and outputs. Schemas are never inferred."""

from pyspark.sql import types as T

# A typed sensor reading; ``seq`` is the reading's position in its stream.
READING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

# A message as a message-queue source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The five string fields of an ad topic record, in declaration order.
TIME_RECORDS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("timestamp", "record1", "record2", "record3", "record4")
])

# Typed ad record.
AD_DATA = T.StructType([
    T.StructField("aId", T.IntegerType()),
    T.StructField("tId", T.IntegerType()),
    T.StructField("clientId", T.StringType()),
    T.StructField("actionType", T.IntegerType()),
    T.StructField("time", T.LongType()),
])

FILTER_ID = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("time_name", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

FILTER_ID_REMOVED = T.StructType([*FILTER_ID.fields, T.StructField("removed_at", T.TimestampType())])

# An ad record as an earlier job rejected it.
AD_QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

TEMPERATURES = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

CITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

DEPT = T.StructType([
    T.StructField("dept_id", T.LongType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

TABLES = {
    "sensor_readings": READING,
    "ad_log_messages": TOPIC_RECORD,
    "app_log_messages": TOPIC_RECORD,
    "filter_id": FILTER_ID,
    "filter_id_removed": FILTER_ID_REMOVED,
    "ad_quarantine": AD_QUARANTINE,
    "temperatures": TEMPERATURES,
    "city": CITY,
    "dept": DEPT,
}
