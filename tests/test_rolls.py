"""Rolls of landed lines: complete when they show, and the same wherever batches are cut."""

from collections import Counter

import pytest
from pyspark.sql import types as T

from landfall.plans import jobs
from landfall.sources.tables import read_table
from landfall.streaming import rolls

LINE = T.StructType([T.StructField("line", T.StringType())])
# Event times in stream order, some late, one at the very start of a roll.
TIMES = [5, 40, 12, 99, 100, 30, 180, 250, 7, 299, 300, 450]


def land(spark, root, batches):
    for number, at in enumerate(batches):
        rows = [(i, TIMES[i], f"line {i}") for i in at]
        rolls.land_in_rolls(spark.createDataFrame(rows, "seq bigint, timestamp bigint, line string"), root, number, 100)


def published(spark, root):
    return {r.line: r.roll for r in rolls.published_lines(spark, root, LINE).collect()}


def test_rolls_show_when_they_are_over(spark, scratch):
    clocks = [max(TIMES[:i + 1]) for i in range(12)]
    want = {f"line {i}": clocks[i] // 100 * 100 for i in range(12)}
    whole, cut = f"{scratch}/whole", f"{scratch}/cut"
    land(spark, whole, [range(12)])
    # Two checkpoints fall into the first roll, which stays hidden until the clock has left it.
    land(spark, cut, [range(2), range(2, 4)])
    assert published(spark, cut) == {}
    land(spark, cut, [range(2), range(2, 4), range(4, 9)])  # The first two are repeats.
    assert published(spark, cut) == {k: v for k, v in want.items() if v < 200}
    land(spark, cut, [range(2), range(2, 4), range(4, 9), range(9, 10), [], range(10, 12)])
    for root in (whole, cut):
        assert published(spark, root) == {k: v for k, v in want.items() if v < 400}
        rolls.close_last_roll(spark, root, 100)
        assert published(spark, root) == want


@pytest.mark.parametrize("roll_seconds", [60, 300])
def test_published_rolls_of_the_reading_stream(spark, data_dir, roll_seconds):
    root, want, clock = f"{data_dir}/sf0.001", Counter(), None
    routed = jobs.routed_lines(read_table(spark, root, "sensor_readings")).where("NOT _unplaced")
    for r in sorted(routed.collect(), key=lambda r: (r.seq, -r.timestamp)):
        clock = r.timestamp if clock is None else max(clock, r.timestamp)
        want[clock // (roll_seconds * 1000) * roll_seconds * 1000, r.route, r.nc_date] += 1
    got = jobs.publish_rolls(spark, root, roll_seconds, files_per_batch=1)
    assert {(r.roll, r.route, r.nc_date): r.lines for r in got.collect()} == want
