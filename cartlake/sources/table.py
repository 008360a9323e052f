"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten safely: a job that fails halfway leaves a mix of old and new
files, or none. Each write therefore goes to its own directory and is committed by publishing a
small version file that lists the directories that now make up the table:

    data/write=<id>/date_key=2018-06-30/part-00000.parquet
    _versions/00000002.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.functions.names import named
from cartlake.sources.files import Folder, partition_value

# Keeps fact table files near 256 MB.
ROWS_PER_FILE = 2_000_000
# A task that reads 128 MB can write this many files and still average a few megabytes per file.
FILES_PER_TASK = 32
# Partition column of a bucketed table, e.g. key_bucket=2018-06-01_3.
KEY_BUCKET = "key_bucket"

Partitions = Collection[str | None]
Progress = Mapping[str, str]


@dataclass(frozen=True)
class Version:
    """Metadata for one committed snapshot of a table."""

    number: int
    published_at: datetime
    schema: StructType
    # Each entry is a whole write directory or a single partition directory within one.
    folders: tuple[str, ...]
    # The writer's position in its input. Committed atomically with the data, so the two stay consistent.
    progress: Progress
    buckets: int


class Table:
    """A keyed, optionally partitioned table that supports concurrent readers and one writer at a time.

    With `buckets`, each partition, or the whole table, is hash-bucketed on the first key column. A merge of a
    few keys then reads and rewrites only their buckets. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self._own_writes: set[str] = set()
        self._last_seen = 0
        self.path = self._folder.path
        self.data_path = f"{self.path}/data"
        self.buckets = version.buckets if (version := self.current()) else buckets
        self.partition_column = KEY_BUCKET if self.buckets else partition_by

    def exists(self) -> bool:
        return self._folder.exists(_version_file(1))

    def history(self) -> Iterator[Version]:
        """Lazily yield the table's versions, newest first."""
        for number in range(self.version_number(), 0, -1):
            metadata = json.loads(self._folder.read_text(_version_file(number)))
            yield Version(
                number=number,
                published_at=datetime.fromisoformat(metadata["published_at"]),
                schema=StructType.fromJson(metadata["schema"]),
                folders=tuple(metadata["folders"]),
                progress=metadata["progress"],
                buckets=metadata.get("buckets", 0),
            )

    def current(self) -> Version | None:
        return next(self.history(), None)

    def progress(self) -> Progress:
        version = self.current()
        return version.progress if version else {}

    def read(
        self, version: Version | None = None, partitions: Partitions | None = None
    ) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect the result."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        folders = version.folders
        if partitions is not None:
            folders = [
                folder
                for folder in self.leaf_folders(folders)
                if partition_value(folder) in partitions
            ]
        reader = self.spark.read.schema(
            StructType(list(version.schema)).add("write", "string")
        )
        paths = [f"{self.data_path}/{folder}" for folder in folders]
        df = (
            reader.option("basePath", self.data_path)
            .parquet(*paths)
            .select(*map(named, version.schema.names))
        )
        return df if paths else df.limit(0)

    def partition(self, prefix: str = "") -> Column:
        """Return each row's partition value as a string. `prefix` names a struct that holds the row's values."""
        value = (
            F.col(prefix + self.partition_by).cast("string")
            if self.partition_by
            else F.lit(None).cast("string")
        )
        return F.concat_ws("_", value, self._bucket()) if self.buckets else value

    def partitions_for(self, keys: DataFrame, version: Version) -> Partitions | None:
        """Return the partitions in the buckets of `keys`, or None (all of them) if bucket pruning does not apply."""
        if self.buckets < 2 or self.keys[0] not in keys.columns:
            return None
        target_buckets = {
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        }
        existing_partitions = map(partition_value, self.leaf_folders(version.folders))
        return {
            partition
            for partition in existing_partitions
            if partition.rpartition("_")[2] in target_buckets
        }

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the `partition_column` to `df` if the table is bucketed and the column is missing."""
        needs_bucket_column = self.buckets and KEY_BUCKET not in df.columns
        return (
            df.withColumn(KEY_BUCKET, self.partition()) if needs_bucket_column else df
        )

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table with `df`."""
        self.publish(self.balanced(df), self.current(), progress=progress)

    def append(self, df: DataFrame) -> None:
        self.publish(self.balanced(df), self.current(), replacing=())

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for writing: small partitions get one file, and skewed ones are split across tasks."""
        return (
            self.placed(df).hint("rebalance", self.partition_column)
            if self.partition_column
            else df
        )

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether the tasks of `df` span so many table partitions that they would write many small files."""
        if not self.partition_column:
            return False
        task_partitions = df.select(
            F.spark_partition_id().alias("task"), self.partition()
        ).distinct()
        file_count, task_count = task_partitions.agg(
            F.count("*"), F.count_distinct("task")
        ).first()
        return file_count > FILES_PER_TASK * task_count

    def publish(
        self,
        df: DataFrame,
        base: Version | None,
        replacing: Partitions | None = None,
        progress: Progress | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Write `df` without repartitioning it, and commit the version after `base`.

        Overwrites the partitions in `replacing`, or the whole table by default. `progress` defaults
        to that of `base`. If another writer has committed since `base`, this raises
        FileExistsError and leaves the table unchanged.
        """
        retained = list(base.folders) if base and replacing is not None else []
        if replacing:
            retained = [
                folder
                for folder in self.leaf_folders(retained)
                if partition_value(folder) not in replacing
            ]

        write_folder = f"write={uuid.uuid4().hex}"
        # Rows consist mostly of IDs, and Snappy, Spark's default, barely compresses high-entropy strings.
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        writer = self.placed(df).write.options(
            maxRecordsPerFile=rows_per_file, compression=codec
        )
        writer.parquet(
            f"{self.data_path}/{write_folder}", partitionBy=self.partition_column
        )
        self._follow(
            base, df.drop(KEY_BUCKET).schema, [*retained, write_folder], progress
        )
        self._own_writes.add(write_folder)

    def annotate(
        self, base: Version, schema: StructType, progress: Progress | None
    ) -> None:
        """Make a metadata-only commit if the progress has changed or columns have been added."""
        if progress not in (None, base.progress) or schema.names != base.schema.names:
            self._follow(base, schema, base.folders, progress)

    def leaf_folders(self, folders: Iterable[str]) -> list[str]:
        """Expand a version's `folders` into the leaf directories that contain its data files."""
        leaves = []
        for folder in folders:
            if self.partition_column and "/" not in folder:
                leaves += [
                    f"{folder}/{name}" for name in self._folder.list(f"data/{folder}")
                ]
            else:
                leaves.append(folder)
        return leaves

    def remove_own_folders(self, unless_in: Collection[str]) -> list[str]:
        """Delete and return the leaf directories written by this instance, except those in `unless_in`."""
        unreferenced = [
            leaf
            for leaf in self.leaf_folders(self._own_writes)
            if leaf not in unless_in
        ]
        for leaf in unreferenced:
            self._folder.remove(f"data/{leaf}")
        self._own_writes -= set(unreferenced)
        return unreferenced

    def version_number(self) -> int:
        """Return the current version number, or 0. Numbers are contiguous, so a stream lists the history only once."""
        number = self._last_seen or len(self._folder.list("_versions"))
        while self._folder.exists(_version_file(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _follow(
        self,
        base: Version | None,
        schema: StructType,
        folders: Sequence[str],
        progress: Progress | None,
    ) -> None:
        metadata = {
            "published_at": datetime.now(UTC).isoformat(),
            "schema": schema.jsonValue(),
            "folders": folders,
            "progress": (
                (base.progress if base else {}) if progress is None else progress
            ),
            "buckets": self.buckets,
        }
        self._folder.publish_text(
            _version_file(base.number + 1 if base else 1), json.dumps(metadata)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.buckets)).cast("string")


def _version_file(number: int) -> str:
    return f"_versions/{number:08d}.json"
