"""Helpers for running Arrow functions on executors that do not have this package installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.sources.files import Folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `func`, one Arrow batch at a time."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def arrow_array_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a function over Arrow arrays as a UDF.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice when its result is filtered.
    """
    _ship_package(SparkSession.active())
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors via the shared folder, unless it was loaded from a `--py-files` archive."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            folder = Folder.scratch(spark)
            archive_name = f"{folder.path.rpartition('/')[2]}.zip"
            folder.publish(archive_name, _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
            _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
