"""Batch and streaming reads of landing inputs, always with a declared schema."""

from __future__ import annotations

import posixpath
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import schemas
from landfall.functions.text import topic_line


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Files that one micro-batch takes unless told otherwise, so that a backlog is worked off in bounded batches.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table read with its declared schema (see :mod:`landfall.schemas`)."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, asked of the file system that serves it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a directory, or one file whose folder holds others.

    New files appearing under the folder become new micro-batches; the source keeps
    the files it has read in its checkpoint, so a restart resumes after them.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, base = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", base).load(folder)
    return reader.load(path)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Sensor readings ``id, timestamp, temperature, seq`` as a batch frame."""
    return read_table(spark, root, "sensor_readings")


def readings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Sensor readings as a stream of Parquet files under ``path``."""
    return stream_files(spark, path, schemas.READING, max_files_per_trigger=max_files_per_trigger)


def write_in_order(table: DataFrame, order: Sequence[str], folder: str, files: int | None = None) -> None:
    """Write ``table`` to the new ``folder`` as Parquet files that a stream reads in ``order``.

    All tasks write at once, each one range. A file stream takes files by modification time,
    so the files are then dated in the order of their ranges. There are at most ``files`` of
    them; by default Spark chooses the number.
    """
    ranges = table.repartitionByRange(files, *order) if files else table.repartitionByRange(*order)
    ranges.sortWithinPartitions(*order).write.parquet(folder)
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [f.getPath() for f in fs.listStatus(path) if f.getPath().getName().startswith("part-")]
    files.sort(key=lambda f: (int(f.getName().split("-")[1]), f.getName()))
    first = time.time_ns() // 1_000_000 - len(files)
    for at, file in enumerate(files, first):
        fs.setTimes(file, at, -1)
        if fs.getFileStatus(file).getModificationTime() != at:
            raise OSError(f"the file system of {folder} does not keep modification times")


def replayed_readings(spark: SparkSession, root: str, folder: str, order: Sequence[str] = ("seq",),
                      max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The table of sensor readings as a stream in ``order``, whatever the order of its files.

    ``folder`` is new and takes the ordered copy. Jobs that carry a clock or a sum from batch
    to batch give the same result for any number of files in a batch.
    """
    write_in_order(readings(spark, root), order, folder)
    return readings_stream(spark, folder, max_files_per_trigger)


def topic_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Message-queue records (``key, value, topic, partition, offset, timestamp, ...``) kept as a table."""
    return read_table(spark, root, name, schemas.TOPIC_RECORD)


def topic_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Message-queue records replayed from Parquet files under ``path`` as a stream."""
    return stream_files(spark, path, schemas.TOPIC_RECORD, max_files_per_trigger=max_files_per_trigger)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  group_id_prefix: str | None = None, starting_offsets: str = "earliest",
                  **options: str) -> DataFrame:
    """Records of a Kafka topic as a stream with the :data:`schemas.TOPIC_RECORD` columns.

    Needs the ``spark-sql-kafka`` connector on the classpath. Offsets are tracked in
    the query's checkpoint; ``startingOffsets`` applies only to a fresh checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(f.name) for f in schemas.TOPIC_RECORD.fields])


def kafka_lines(spark: SparkSession, bootstrap_servers: str, topic: str,
                group_id_prefix: str | None = None, **options: str) -> DataFrame:
    """One text line per Kafka message: the payload decoded as UTF-8, line end removed."""
    records = kafka_records(spark, bootstrap_servers, topic, group_id_prefix, **options)
    return records.select(topic_line(F.col("value")).alias("value"))
