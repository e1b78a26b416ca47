"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger_seconds: int | None = None):
    """Process a stream with ``foreachBatch``.

    With no interval the query processes what has landed when it starts and
    stops (a scheduled, one-at-a-time run; arrivals during the run wait for the
    next one; an empty source does nothing). With an interval it keeps running.
    The checkpoint holds the offsets, so a restart neither loses nor repeats
    input; handlers write per-batch outputs that a replay overwrites.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{int(trigger_seconds)} seconds").start()
