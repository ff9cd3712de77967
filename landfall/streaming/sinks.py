"""Sinks that accept one micro-batch at a time and can be replayed without duplicates.

``foreachBatch`` is at-least-once, so a batch may be written again after a failure.
Batches with partition columns are staged whole in a hidden folder and their files then
moved to ``<root>/<partition>=<value>/``; a replay finds the finished staging folder and
only moves what is left in it. Batches without partition columns go to
``<root>/batch=<id>/`` and a replay overwrites exactly that folder. Either way the landed
files equal one uninterrupted run.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
STAGING = ".landing"
# Parquet options for text columns that one task may have to read whole: about 40 % smaller than Spark's defaults.
SMALL_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}
# Ends each landed text line, so that a line feed or carriage return inside a record stays there.
LINE_END = "\r\n"
# Staging folders that this process has emptied, by root and streaming query.
_emptied: dict[tuple[str, str], str] = {}

BatchSink = Callable[[DataFrame, int], None]


def output_batch(spark: SparkSession, batch_id: int) -> int:
    """The number under which the running streaming query stores batch ``batch_id``.

    Batch ids restart at 0 with every new checkpoint, so they are prefixed with a checksum
    of the query id, which lives with the checkpoint: a replay finds its own output, and a
    new query never replaces that of an older one. Outside a query the id is taken as it is.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return (zlib.crc32(query.encode()) << 31) + batch_id if query else batch_id


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = (),
                fmt: str = "parquet", suffix: str | None = None,
                max_records_per_file: int | None = None, files_per_partition: int | None = None,
                options: dict[str, str] | None = None, locations: dict[str, str] | None = None) -> None:
    """Write one micro-batch below ``root`` once, however often it is replayed.

    By default each task writes one file per partition value it holds. With
    ``files_per_partition`` rows are first shuffled by partition value plus a salt of
    that many buckets, so a busy day is spread over that many writers and files
    instead of one; the salt is a hash of the row, so a retried task sends every row
    to the same place again.

    ``fmt="text"`` needs exactly one string column besides ``partition_by``; with a
    ``suffix`` the text files end in ``.<suffix>``. ``locations`` gives the folders of
    partition values that are kept elsewhere than below ``root``.
    """
    spark = df.sparkSession
    number = output_batch(spark, batch_id)
    staged = f"{root}/{STAGING}/{number}"
    if partition_by and path_exists(spark, f"{staged}/_SUCCESS"):
        _move_staged(spark, staged, root, suffix, locations)
        return
    out = df if partition_by else df.withColumn(BATCH_COLUMN, F.lit(number).cast("long"))
    if files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
        out = out.repartition(*[F.col(p) for p in partition_by], salt)
    writer = (out.write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "static" if partition_by else "dynamic")
              .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
              .partitionBy(*(partition_by or [BATCH_COLUMN])))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if fmt == "text":
        writer = writer.option("lineSep", LINE_END)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(staged if partition_by else root)
    if partition_by:
        _move_staged(spark, staged, root, suffix, locations)


def _move_staged(spark: SparkSession, staged: str, root: str, suffix: str | None,
                 locations: dict[str, str] | None = None) -> None:
    """Move the files of a complete staging folder to the same partitions below ``root``.

    The emptied folder marks the batch as landed. A query never replays a batch older than
    its last, so the folder it emptied before this one is removed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source = path(staged)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = fs.getFileStatus(source).getPath().toUri().getPath()
    files = fs.listFiles(source, True)
    while files.hasNext():
        file = files.next().getPath()
        name = file.getName()
        if name.startswith(("_", ".")):
            continue
        partition = file.getParent().toUri().getPath()[len(top):]
        folder = path((locations or {}).get(partition.split("=", 1)[-1]) or root + partition)
        fs.mkdirs(folder)
        if not fs.rename(file, path(folder, name.replace(".txt", f".{suffix}") if suffix else name)):
            raise OSError(f"cannot move {file} to {folder}")
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query:
        before = _emptied.get((root, query))
        if before and before != staged:
            remove_own(spark, before)
        _emptied[root, query] = staged


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def has_partitions(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds at least one ``name=value`` partition directory.

    Only the top level of ``root`` is listed: one entry per partition value.
    """
    if not path_exists(spark, root):
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any("=" in st.getPath().getName() and not st.getPath().getName().startswith((".", "_"))
               for st in fs.listStatus(hpath))


def read_landed_lines(spark: SparkSession, root: str, partition_by: Sequence[str] = ("dt",),
                      line: str = "line") -> DataFrame:
    """Lines landed below ``root`` with their partition values, read back as strings.

    Partition values are declared as strings, so ``dt=20250601`` stays text.
    """
    schema = T.StructType([T.StructField("value", T.StringType())]
                          + [T.StructField(p, T.StringType()) for p in partition_by])
    if not has_partitions(spark, root):
        return spark.createDataFrame([], schema).select(*partition_by, F.col("value").alias(line))
    landed = spark.read.schema(schema).option("basePath", root).option("lineSep", LINE_END).text(root)
    return landed.select(*partition_by, F.col("value").alias(line))


def read_landed(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows landed below ``root`` in ``fmt`` with a declared schema (partition columns included)."""
    if not has_partitions(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).option("basePath", root).load(root)


def fan_out(*sinks: BatchSink, persist: bool = True) -> BatchSink:
    """One ``foreachBatch`` function feeding several sinks from a single pass of the source.

    The batch is cached once so each sink reads the cached rows instead of
    re-reading the source; sinks must be idempotent per batch id.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if persist:
            batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            if persist:
                batch.unpersist()
    return run


def console(df: DataFrame, label: str | None = None, rows: int | None = 20, column: str | None = None) -> None:
    """Print a preview of ``df``, or every row with ``rows=None``, prefixed with ``label> `` when given.

    All rows are fetched one partition at a time, so the driver never holds the whole result.
    """
    if column is not None and label is not None:
        df = df.select(F.concat(F.lit(label + "> "), F.col(column)).alias(column))
    elif label is not None:
        df = df.select(F.lit(label).alias("label"), *df.columns)
    if rows is None:
        for row in df.toLocalIterator():
            print(*row, sep="\t")
    else:
        df.show(rows, truncate=False)


def labelled(df: DataFrame, label: str, column: str) -> DataFrame:
    """Rows ``(label, text)`` with ``text`` the console form ``label> value``."""
    return df.select(F.lit(label).alias("label"),
                     F.concat(F.lit(label + "> "), F.col(column)).alias("text"))


def export_single_file(df: DataFrame, path: str, fmt: str = "text", stored: bool = False) -> None:
    """Write ``df`` as exactly one file at the new folder ``path``; fail if ``path`` exists.

    The rows are computed in parallel and only gathered into one writer task at
    the end (``repartition(1)``, not ``coalesce(1)``, which would also serialise the
    work upstream). With ``stored``, ``df`` does little more than read files: the writer then
    reads them itself, which in a compact format is less than the lines sent through a shuffle.
    An existing target is never touched.
    """
    gathered = df.coalesce(1) if stored else df.repartition(1)
    gathered.write.mode("errorifexists").format(fmt).option("lineSep", LINE_END).save(path)


def console_stream(stream: DataFrame, checkpoint: str, label: str | None = None, rows: int = 20,
                   column: str | None = None):
    """Start an append-only console query printing at most ``rows`` rows per micro-batch.

    With ``label`` and ``column`` each printed line reads ``label> value``.
    """
    out = stream
    if label is not None and column is not None:
        out = stream.select(F.concat(F.lit(label + "> "), F.col(column)).alias(column))
    return (out.writeStream.format("console").outputMode("append").option("numRows", rows)
            .option("truncate", "false").option("checkpointLocation", checkpoint).start())


def append_to_table(df: DataFrame, table: str, checkpoint: str | None = None):
    """Append a batch frame to catalogue table ``table``, or start a stream appending to it.

    A session that has already read the table sees rows a stream appended after
    ``spark.catalog.refreshTable(table)``. A stream keeps a log of the files it wrote
    in the table's folder and readers then list only those, so a table fed by a
    stream should not also take batch appends.
    """
    if df.isStreaming:
        return (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .toTable(table))
    df.write.mode("append").insertInto(table)
    return None
