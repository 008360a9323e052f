"""The storage layout of a lakehouse under its root folder."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake import tables
from cartlake.entities import AUDIT_COLUMNS, Entity
from cartlake.functions.names import named, quote_identifier
from cartlake.session import configure
from cartlake.sources import frames, landing
from cartlake.sources.files import Folder, file_stream, partition_value
from cartlake.sources.raw import RawSource
from cartlake.sources.table import Table
from cartlake.tables import TableSpec

LAYERS = ("landing", "bronze", "silver", "gold", "_checkpoints", "_meta")

KEY_BUCKETS = "spark.cartlake.keyBuckets"
_CORES_PER_BUCKET = 8

# Ingestion metadata stored in every bronze record alongside the entity's columns.
_INGESTED_SCHEMA = f"{landing.MANIFEST_SCHEMA}, chunk int, extra_fields array<struct<name: string, value: string>>"
_INGESTED_NAMES = ("entity", "file_size", "file_mod_time", "chunk", "extra_fields")


def stored_name(column: str) -> str:
    """Return a source column's name in bronze files. Reserved names are quoted, as headers never contain quotes."""
    return f'"{column}"' if column in _INGESTED_NAMES else column


class Lakehouse:
    """The folders and tables of one lakehouse.

    `history` is raw data that was ingested elsewhere. Its bronze rows and manifest are treated as part
    of this lakehouse and read in place, so years of historical loads can be used without copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: RawSource | None = None
    ):
        self.spark = configure(spark)
        self._folder = Folder(spark, root)
        self._history = history
        self._tables: dict[TableSpec, Table] = {}
        self.root = self._folder.path
        self.bronze_path = f"{self.root}/bronze"

    def exists(self) -> bool:
        return self._folder.exists("_meta")

    def create_layers(self) -> Lakehouse:
        """Create any missing layer folders."""
        for layer in LAYERS:
            self._folder.create(layer)
        return self

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            path = f"{self.root}/{spec.layer}/{spec.name}"
            self._tables[spec] = Table(
                self.spark, path, spec.keys, spec.partition_by, self._key_buckets(spec)
            )
        return self._tables[spec]

    def silver(self, entity: Entity) -> Table:
        return self.table(tables.SILVER[entity])

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def landing(self, run_date: date | None = None) -> DataFrame:
        return landing.read_folder(self.spark, f"{self.root}/landing", run_date)

    def passed_over(self, run_date: date | None = None) -> list[str]:
        return landing.passed_over(self.spark, f"{self.root}/landing/{run_date or ''}")

    def landing_stream(self, **options: str) -> DataFrame:
        return landing.stream_folder(self.spark, f"{self.root}/landing", **options)

    def manifest(self) -> DataFrame:
        """Return the manifest of all file loads, or an empty DataFrame before the first load."""
        table = self.table(tables.MANIFEST)
        manifest_df = (
            table.read()
            if table.exists()
            else frames.empty(self.spark, landing.MANIFEST_SCHEMA)
        )
        return (
            manifest_df.unionByName(self._history.manifest())
            if self._history
            else manifest_df
        )

    def ingested(self, run_dates: Collection[str] | None = None) -> DataFrame:
        """Return the file version, chunk and extra fields of each ingested record, excluding `history`."""
        return self._read_bronze(self.ingested_folders(run_dates), _INGESTED_SCHEMA)

    def ingested_folders(
        self, run_dates: Collection[str] | None = None, entity: Entity | None = None
    ) -> list[str]:
        entity_folders = (
            [_bronze_folder(entity)]
            if entity
            else [f"bronze/{name}" for name in self._folder.list("bronze")]
        )
        folders = (
            f"{parent}/{partition}"
            for parent in entity_folders
            for partition in self._folder.list(parent)
        )
        return [
            folder
            for folder in folders
            if run_dates is None or partition_value(folder) in run_dates
        ]

    def bronze_folder(self, entity: Entity) -> str:
        return f"{self.root}/{_bronze_folder(entity)}"

    def has_bronze(self, entity: Entity) -> bool:
        return self._has_history(entity) or bool(self.ingested_folders(entity=entity))

    def bronze_columns(self, entity: Entity) -> list[str]:
        """Return the entity's registered columns, then those added by landing files. Columns are never dropped."""
        folder = f"_meta/bronze_columns/{entity.name}"
        schema_updates = (
            self._folder.read_text(f"{folder}/{file}")
            for file in self._folder.list(folder)
        )
        added_columns = {
            name for update in schema_updates for name in json.loads(update)
        }
        return [*entity.columns, *sorted(added_columns - set(entity.columns))]

    def add_bronze_columns(self, entity: Entity, column_names: Iterable[str]) -> None:
        """Record any new columns in the metadata, so that readers do not need to merge the schemas of all files."""
        if new_columns := sorted(set(column_names) - set(self.bronze_columns(entity))):
            self._folder.publish_text(
                f"_meta/bronze_columns/{entity.name}/{uuid.uuid4().hex}.json",
                json.dumps(new_columns),
            )

    def bronze(
        self, entity: Entity, run_dates: Collection[str] | None = None
    ) -> DataFrame:
        """Read the bronze rows for `run_dates`, or for all runs. Columns missing from a source file are null."""
        folders = self.ingested_folders(run_dates, entity)
        history_df = (
            self._history.bronze(entity, run_dates)
            if self._has_history(entity)
            else None
        )
        if (
            history_df is not None
            and not folders
            and history_df.columns == [*self.bronze_columns(entity), *AUDIT_COLUMNS]
        ):
            return history_df
        return _with_history(
            self._read_bronze(folders, self._bronze_schema(entity)), history_df
        )

    def bronze_stream(self, entity: Entity, **options: str) -> DataFrame:
        """Stream the entity's bronze rows, using the columns that are known when the stream starts."""
        self._folder.create(_bronze_folder(entity))
        stream_df = file_stream(
            self.spark, self._bronze_schema(entity), options
        ).parquet(self.bronze_folder(entity))
        history_df = (
            self._history.bronze_stream(entity, **options)
            if self._has_history(entity)
            else None
        )
        return _with_history(stream_df, history_df)

    def bronze_files(self, entity: Entity) -> dict[str, str]:
        fingerprints = (
            self._history.bronze_files(entity) if self._has_history(entity) else {}
        )
        for folder in self.ingested_folders(entity=entity):
            run_date = partition_value(folder)
            fingerprints[run_date] = " and ".join(
                filter(None, [fingerprints.get(run_date), self._folder.summary(folder)])
            )
        return fingerprints

    def _bronze_schema(self, entity: Entity) -> str:
        # A file stream returns the partition column last, regardless of its position in the schema.
        source_ddl = ", ".join(
            f"{quote_identifier(stored_name(name))} string"
            for name in self.bronze_columns(entity)
        )
        return (
            f"{source_ddl}, ingested_at timestamp, source_file string, run_date string"
        )

    def _read_bronze(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return frames.empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.bronze_path)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def _key_buckets(self, spec: TableSpec) -> int:
        """Return the bucket count for a new table: the configured value, or a default that scales with the cluster."""
        default_buckets = max(
            spec.min_buckets,
            self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET,
        )
        return spec.min_buckets and int(
            self.spark.conf.get(KEY_BUCKETS, None) or default_buckets
        )

    def _has_history(self, entity: Entity) -> bool:
        return self._history is not None and self._history.has_bronze(entity)


def _bronze_folder(entity: Entity) -> str:
    return f"bronze/entity={entity.name}"


def _with_history(bronze_df: DataFrame, history_df: DataFrame | None) -> DataFrame:
    """Restore the source column names, union any historical rows, and move the audit columns to the end."""
    df = bronze_df.drop("entity").withColumnsRenamed(
        {stored_name(name): name for name in _INGESTED_NAMES}
    )
    if history_df is not None:
        df = df.unionByName(history_df, allowMissingColumns=True)
    return df.select(
        *(named(name) for name in df.columns if name not in AUDIT_COLUMNS),
        *AUDIT_COLUMNS,
    )
