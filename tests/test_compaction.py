"""Compaction of landed days: no line is lost, repeated or moved, whatever happens in between."""

from collections import Counter

import pytest

from landfall.sources import catalog
from landfall.streaming import compaction, sinks


@pytest.fixture()
def landed(spark, scratch):
    """A landing table fed by three batches, with repeated lines and line breaks inside lines."""
    table, root = "compaction_test", f"{scratch}/lines"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    catalog.declare_landing_table(spark, table, root)

    def land(batch_id, rows):
        batch = spark.createDataFrame(rows, "dt string, line string").repartition(3)
        days = sorted({day for day, _ in rows})
        sinks.write_batch(batch, root, batch_id, ["dt"], fmt="text",
                          locations=catalog.partition_locations(spark, table, "dt", days))
        catalog.publish_partitions(spark, table, [{"dt": day} for day in days])

    rows = [(f"2025060{d}", f"line {i % 7} é\nof {d}") for d in (1, 2) for i in range(30)] + [("20250603", "")]
    for i in range(3):
        land(i, rows)
    yield table, root, land, rows
    spark.sql(f"DROP TABLE {table}")


def held(spark, table):
    return Counter((r.dt, r.line) for r in compaction.landed_lines(spark, table).collect())


def files(spark, table):
    return {r.dt: r["count"] for r in compaction.landed_lines(spark, table).distinct().select("dt", "file").distinct()
            .groupBy("dt").count().collect()}


def test_compaction_keeps_every_line(spark, landed):
    table, root, land, rows = landed
    want = Counter(rows * 3)
    assert held(spark, table) == want and files(spark, table)["20250601"] > 1
    reading = compaction.landed_lines(spark, table)
    reading.count()
    assert compaction.compact_days(spark, table, root) == ["20250601", "20250602", "20250603"]
    assert files(spark, table) == {"20250601": 1, "20250602": 1, "20250603": 1} and held(spark, table) == want
    # A read that was planned before the switch still finds each line once.
    assert Counter((r.dt, r.line) for r in reading.collect()) == want
    assert compaction.compact_days(spark, table, root) == []
    land(3, rows)
    assert held(spark, table) == Counter(rows * 4)
    assert compaction.compact_days(spark, table, root, days=["20250602"]) == ["20250602"]
    assert held(spark, table) == Counter(rows * 4)


def test_large_days_keep_several_files(spark, landed):
    table, root, _, rows = landed
    compaction.compact_days(spark, table, root, target_bytes=400)
    size = 3 * sum(len(line.encode()) + 2 for day, line in rows if day == "20250601")
    assert 1 < files(spark, table)["20250601"] <= -(-size // 400) and held(spark, table) == Counter(rows * 3)


def test_an_interrupted_compaction_loses_nothing(spark, landed, monkeypatch):
    table, root, _, rows = landed
    switch, calls = catalog.move_partition, []

    def failing(*args):
        if calls:
            raise OSError("stopped for the test")
        calls.append(switch(*args))

    monkeypatch.setattr(catalog, "move_partition", failing)
    with pytest.raises(OSError):
        compaction.compact_days(spark, table, root)
    assert held(spark, table) == Counter(rows * 3)
    monkeypatch.undo()
    assert compaction.compact_days(spark, table, root) == ["20250602", "20250603"]
    assert held(spark, table) == Counter(rows * 3)
