"""Catalogue access: attach the session catalogue, scan tables, declare and publish partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def attach_catalog(spark: SparkSession, database: str = "default",
                   catalog: str = "spark_catalog") -> str:
    """Make ``catalog`` and its ``database`` current; returns the catalogue implementation.

    The session catalogue is Hive-backed when the session was built with Hive
    support (settings from ``hive-site.xml``), else Spark's in-memory catalogue.
    Hive support cannot be switched on after the session has started.
    """
    spark.catalog.setCurrentCatalog(catalog)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory")


def scan(spark: SparkSession, table: str) -> DataFrame:
    """``SELECT * FROM table`` resolved in the current catalogue and database."""
    return spark.sql(f"SELECT * FROM {table}")


def register_files(spark: SparkSession, table: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Declare ``table`` in the current database over the files at ``path``.

    Only metadata is written; the files stay where they are and are never modified. With
    ``partition_by`` no partition shows until :func:`publish_partitions` adds it.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt} {parts}OPTIONS (path '{path}')")


def declare_landing_table(spark: SparkSession, table: str, path: str,
                          partition_by: tuple[str, ...] = ("dt",), fmt: str = "text") -> None:
    """An external line table over a landing root, partitioned by ``partition_by``.

    Declaring it registers no partition, so nothing is visible until
    :func:`publish_partitions` adds the ones a job has written.
    """
    parts = ", ".join(f"`{p}` STRING" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (value STRING, {parts}) "
              f"USING {fmt} PARTITIONED BY ({', '.join(partition_by)}) "
              f"OPTIONS (path '{path}', lineSep '\\r\\n')")


def publish_partitions(spark: SparkSession, table: str, partitions: Iterable[Mapping[str, object]]) -> None:
    """Add partitions (idempotently) so the catalogue table shows the files under them.

    Partitions that exist keep their folder; new files in them become visible to this session.
    """
    published = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    specs = []
    for spec in partitions:
        # Spark's own catalogue would move an existing partition back to its default folder.
        if "/".join(f"{k}={v}" for k, v in spec.items()) in published:
            continue
        inner = ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
        specs.append(f"PARTITION ({inner})")
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.catalog.refreshTable(table)


def partition_locations(spark: SparkSession, table: str, column: str, values: Iterable[str]) -> dict[str, str]:
    """The folder of each published partition ``column`` = value; values without partition are left out."""
    published = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    found = {}
    for value in values:
        if f"{column}={value}" in published:
            rows = spark.sql(f"DESCRIBE EXTENDED {table} PARTITION (`{column}` = {_literal(value)})").collect()
            at = [r["col_name"] for r in rows].index("# Detailed Partition Information")
            found[value] = next(r["data_type"] for r in rows[at:] if r["col_name"].startswith("Location"))
    return found


def move_partition(spark: SparkSession, table: str, partition: Mapping[str, object], location: str) -> None:
    """Let a partition show the files at ``location`` from now on; running reads keep the former ones."""
    spec = ", ".join(f"`{k}` = {_literal(v)}" for k, v in partition.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION {_literal(location)}")


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition directory found under the table's path (a full listing)."""
    spark.catalog.recoverPartitions(table)


def describe(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(position, name, type)`` of each column, positions counted from 1."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def _literal(value: object) -> str:
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
