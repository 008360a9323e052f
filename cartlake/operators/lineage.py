"""Lineage truncation that tolerates executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import get_checkpoint_dir
from cartlake.sources.files import Folder

Stage = Callable[..., DataFrame]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the shared checkpoint directory so that all downstream reads see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    partition_by: str | None = None,
    folder: Folder | None = None,
    **options: str,
) -> DataFrame:
    """Materialise `rows` like `checkpoint`, but as Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. A small result derived from large inputs would therefore
    not be broadcast, and iterative self-joins square the estimate until it stalls the planner.
    """
    spark = rows.sparkSession
    path = f"{(folder or Folder.scratch(spark)).path}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, write: Stage = stage) -> Iterator[Stage]:
    """Yield a `stage` function for temporary tables that are deleted when the context exits."""
    folder = Folder.scratch(spark)
    try:
        yield partial(write, folder=folder)
    finally:
        folder.remove("")
