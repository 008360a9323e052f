"""Tests that streams match the reference SQL over the full input, regardless of row order, batching or restarts."""

import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import tables
from cartlake.entities import ORDERS
from cartlake.queries import expected, streams
from cartlake.streaming import landing
from tests.support import assert_same_rows, connect, parse_csv, read_table

NUM_BATCHES = 3


class StreamingSourceDir:
    """A streaming source directory that receives an extract's tables as part files of randomly ordered rows."""

    def __init__(self, data_dir: str, folder: Path):
        self._data_dir = data_dir
        self.path = str(folder)

    def deliver(self, table_name: str, *parts: int) -> None:
        source_table = pq.read_table(f"{self._data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                source_table.take(shuffled_indices[part::NUM_BATCHES]),
                table_dir / f"part-{part}.parquet",
            )
            # Backdate each part a year before the previous one to simulate copies that preserve modification times.
            os.utime(
                table_dir / f"part-{part}.parquet",
                (0, datetime(2020 - part, 1, 1).timestamp()),
            )


@pytest.fixture
def feed(odd_dir, tmp_path):
    return StreamingSourceDir(odd_dir, tmp_path / "feed")


def run_reference_sql(data_dir, query):
    return connect(data_dir).sql(expected.load_statements()[query.__name__]).fetchall()


def ingested_counts(data_dir):
    file_counts, record_counts = Counter(), Counter()
    for file in read_table(data_dir, "landing_files"):
        if num_records := len(parse_csv(file["content"])[1]):
            file_counts[file["entity"], file["run_date"]] += 1
            record_counts[file["entity"], file["run_date"]] += num_records
    return [(*key, file_counts[key], record_counts[key]) for key in file_counts]


def test_every_landing_file_is_ingested(spark, any_dir):
    assert_same_rows(
        streams.stream_landing_ingest(spark, any_dir), ingested_counts(any_dir)
    )


def test_landing_backlog_is_ingested_in_multiple_micro_batches(
    spark, odd_dir, feed, lake, monkeypatch
):
    monkeypatch.setattr(landing, "BATCH_BYTES_PER_CORE", 1)
    feed.deliver("landing_files", *range(NUM_BATCHES))
    assert_same_rows(
        streams.stream_landing_ingest(spark, feed.path, lake.root),
        ingested_counts(odd_dir),
    )
    assert lake.ingested().select("ingested_at").distinct().count() == NUM_BATCHES


def test_landing_micro_batch_replay_is_idempotent(spark, odd_dir, feed, lake):
    feed.deliver("landing_files", 0, 1)
    streams.stream_landing_ingest(spark, feed.path, lake.root)
    # Clear the checkpoint's commit log so Spark treats the batch as unfinished and replays it.
    for commit_file in Path(
        lake.stream_checkpoint("landing_ingest"), "commits"
    ).iterdir():
        commit_file.unlink()
    feed.deliver("landing_files", 2)
    assert_same_rows(
        streams.stream_landing_ingest(spark, feed.path, lake.root),
        ingested_counts(odd_dir),
    )
