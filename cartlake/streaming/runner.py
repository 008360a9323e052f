"""Runner for streaming queries that merge micro-batches into lakehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.jobs import catalog
from cartlake.jobs.maintenance import RETENTION, vacuum_tables
from cartlake.sources.lakehouse import Lakehouse

BATCHES_PER_CLEANUP = 100


def start(
    lake: Lakehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` at the trigger interval `every` (e.g. "5 minutes"), or if unset, until the input is drained.

    The checkpoint is stored in the lakehouse under `name`. Spark replays an unfinished batch after a
    restart, so `process_batch` must be idempotent. Catalog views are refreshed after every batch, and
    the stream periodically vacuums the expired files that it wrote.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        catalog.refresh_views(lake)
        if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
            vacuum_tables(lake, RETENTION)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.stream_checkpoint(name))
        .trigger(**trigger)
        .foreachBatch(process_and_clean_up)
        .start()
    )
