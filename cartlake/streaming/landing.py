"""Streaming ingestion of landing files into bronze."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake.jobs.bronze import BronzeLoad
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.raw import RawSource
from cartlake.streaming import runner

# Each micro-batch is staged while it is written, so split a backlog into batches that fit the cluster.
BATCH_BYTES_PER_CORE = 256 << 20


def start_ingest(
    lake: Lakehouse, source: RawSource, every: str | None = None
) -> StreamingQuery:
    """Append records from the landing files of `source` to bronze as they arrive, processing each path once.

    Unlike the batch ingest, this accepts files of any entity, does not wait for a complete run, keeps no
    manifest, and does not detect changes to a path it has already processed. Because paths are never
    reprocessed, it also accepts files with colliding column names, storing the second in `extra_fields`.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache the micro-batch: unlike a table, it rereads all columns on every use, including file contents.
        files_df = batch_df.persist()
        try:
            BronzeLoad(lake, files_df).write(files_df, datetime.now(UTC))
        finally:
            files_df.unpersist()

    max_batch_bytes = BATCH_BYTES_PER_CORE * lake.spark.sparkContext.defaultParallelism
    landing_df = source.landing_stream(maxBytesPerTrigger=str(max_batch_bytes))
    return runner.start(lake, "landing_ingest", landing_df, append_batch, every)
