"""Start, drain and stop streaming queries with checkpointed, restartable settings."""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.streaming.sinks import BatchSink


@dataclass
class StreamOptions:
    """How a landing query runs.

    ``checkpoint`` holds offsets, commits and state; reuse it to resume. ``roll_seconds``
    is the trigger interval and therefore how often new files are started;
    ``available_now`` instead drains what is available and stops.
    """

    checkpoint: str
    roll_seconds: int | None = None
    available_now: bool = False
    name: str | None = None
    output_mode: str = "append"


def start(stream: DataFrame, sink: BatchSink, options: StreamOptions) -> StreamingQuery:
    """Start ``stream`` with ``sink`` as its ``foreachBatch`` function."""
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", options.checkpoint)
              .outputMode(options.output_mode))
    if options.name:
        writer = writer.queryName(options.name)
    if options.available_now:
        writer = writer.trigger(availableNow=True)
    elif options.roll_seconds:
        writer = writer.trigger(processingTime=f"{options.roll_seconds} seconds")
    return writer.start()


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 600.0,
                       mid_batch: bool = True) -> None:
    """Stop ``query`` once ``batches`` batches have completed, as an operator's cancel would.

    With ``mid_batch`` the stop is issued as soon as the next batch has started, so
    it interrupts that batch while it is being written.
    """
    deadline = time.time() + timeout_s
    while time.time() < deadline and query.isActive:
        done = [p for p in query.recentProgress if p.get("batchId", -1) >= batches - 1]
        if done:
            break
        time.sleep(0.05)
    if mid_batch:
        stopper = threading.Timer(0.2, query.stop)
        stopper.start()
        stopper.join()
    else:
        query.stop()
