"""Raw data sources: landing files, bronze tables and the manifest that links them."""

from __future__ import annotations

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import Entity
from cartlake.session import configure
from cartlake.sources import frames, landing
from cartlake.sources.files import Folder, file_stream

# Sentinel run date for files that are not partitioned by run.
ALL_RUNS = "*"


class RawSource(Protocol):
    """The common interface of an extract and a lakehouse. Streaming methods accept Spark's file source options."""

    spark: SparkSession

    def landing(self) -> DataFrame: ...

    def landing_stream(self, **options: str) -> DataFrame: ...

    def manifest(self) -> DataFrame: ...

    def has_bronze(self, entity: Entity) -> bool: ...

    def bronze(
        self, entity: Entity, run_dates: Collection[str] | None = None
    ) -> DataFrame: ...

    def bronze_files(self, entity: Entity) -> dict[str, str]:
        """Return a change detection fingerprint for each run, or for `ALL_RUNS`, without opening any files."""

    def bronze_stream(self, entity: Entity, **options: str) -> DataFrame: ...


class Extract:
    """A read-only folder of Parquet tables, each a file or a folder named `<table>.parquet`.

    The tables are `landing_files`, `bronze_manifest` and each entity's bronze table. Schemas are
    explicit, so opening a table does not trigger a Spark job for schema inference.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, path)

    def landing(self) -> DataFrame:
        return landing.from_table(self._read("landing_files", landing.TABLE_SCHEMA))

    def landing_stream(self, **options: str) -> DataFrame:
        return landing.from_table(
            self._stream("landing_files", landing.TABLE_SCHEMA, options)
        )

    def manifest(self) -> DataFrame:
        if not self._folder.exists("bronze_manifest.parquet"):
            return frames.empty(self.spark, landing.MANIFEST_SCHEMA)
        return self._read("bronze_manifest", landing.MANIFEST_SCHEMA)

    def has_bronze(self, entity: Entity) -> bool:
        return self._folder.exists(f"{entity.bronze_table}.parquet")

    def bronze(
        self, entity: Entity, run_dates: Collection[str] | None = None
    ) -> DataFrame:
        bronze_df = self._read(entity.bronze_table, entity.bronze_schema)
        return (
            bronze_df
            if run_dates is None
            else bronze_df.filter(F.col("run_date").isin(list(run_dates)))
        )

    def bronze_files(self, entity: Entity) -> dict[str, str]:
        return {ALL_RUNS: self._folder.summary(f"{entity.bronze_table}.parquet")}

    def bronze_stream(self, entity: Entity, **options: str) -> DataFrame:
        return self._stream(entity.bronze_table, entity.bronze_schema, options)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._folder.path}/{table_name}.parquet"
        )

    def _stream(
        self, table_name: str, schema: str, options: dict[str, str]
    ) -> DataFrame:
        # A file stream accepts a folder or a glob pattern, but not the path of a single file.
        glob_pattern = f"{self._folder.path}/{{{table_name}.parquet}}"
        return file_stream(self.spark, schema, options).parquet(glob_pattern)
