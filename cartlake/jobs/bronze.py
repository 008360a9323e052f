"""Ingest landing files into bronze, loading each file version exactly once."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import AUDIT_COLUMNS, ENTITIES, ENTITY_NAMES, Entity
from cartlake.jobs import catalog
from cartlake.operators.joins import broadcast_if_small, union_all
from cartlake.operators.lineage import checkpoint, workspace
from cartlake.plans.landing import pending_files
from cartlake.session import run_concurrently
from cartlake.sources import frames
from cartlake.sources.csv_files import (
    CHUNK_KEY,
    UNREGISTERED,
    CsvFiles,
    unmapped_fields,
    value_of,
)
from cartlake.sources.lakehouse import Lakehouse, stored_name
from cartlake.sources.landing import FILE_COLUMNS

log = logging.getLogger(__name__)

_EPOCH = datetime.fromtimestamp(0, UTC)
_RESERVED_NAMES = [*AUDIT_COLUMNS, *tables.STORAGE_COLUMNS]


@dataclass(frozen=True)
class IngestReport:
    # Files recorded in the manifest, each with its `record_count`.
    files: DataFrame
    # Maps each rejected run to its missing entities.
    refused_runs: dict[str, list[str]]
    # Rejected files, with the reason in `problem`. They are not loaded or added to the manifest, so they stay pending.
    refused_files: DataFrame


def ingest_run(
    spark: SparkSession, base_dir: str, run_date: date | None = None
) -> IngestReport:
    """Create the layer directories and ingest `<base_dir>/landing/<run_date>/`, defaulting to today's run (UTC)."""
    lake = Lakehouse(spark, base_dir).create_layers()
    run_date = run_date or datetime.now(UTC).date()
    return ingest(lake, lake.landing(run_date), expected_runs=[run_date])


def ingest(
    lake: Lakehouse,
    landing_df: DataFrame,
    clock: datetime | None = None,
    expected_runs: Iterable[date] = (),
    outrank_stored: bool = False,
) -> IngestReport:
    """Load new and changed files from all complete runs in `landing_df`, then record them in the manifest.

    An entire run is rejected if it is missing an entity, or if it is in `expected_runs` but has no files. A file is
    rejected if it cannot be fully read or its column names collide. If `outrank_stored` is set, `ingested_at` is
    advanced as needed to just after existing rows in the same runs, so new rows take precedence despite clock skew.
    """
    expected_runs = list(expected_runs)
    for path in (
        path for run in expected_runs or [None] for path in lake.passed_over(run)
    ):
        log.warning("passing over %s, which is not a .csv file in a dated folder", path)
    rejected_runs = find_incomplete_runs(landing_df, expected_runs)
    for run, missing_entities in rejected_runs.items():
        log.warning(
            "refusing run %s, which has no file of: %s",
            run,
            ", ".join(missing_entities),
        )

    accepted_df = landing_df.filter(
        F.col("entity").isin(ENTITY_NAMES)
        & ~F.col("run_date").isin(list(rejected_runs))
    )
    load = BronzeLoad(lake, pending_files(accepted_df, lake.manifest()))
    clock = clock or datetime.now(UTC)
    if outrank_stored and load.file_count:
        clock = max(clock, load.latest_stored_time() + timedelta(microseconds=1))
    rejected_df, rejected_count = load.write(accepted_df, clock, refuse_collisions=True)
    manifest_df = load.files.join(rejected_df, FILE_COLUMNS, "left_anti").withColumn(
        "ingested_at", F.lit(clock)
    )
    if load.file_count > rejected_count:
        lake.table(tables.MANIFEST).append(manifest_df)
    catalog.refresh_views(lake, [tables.MANIFEST])
    log.info("ingested %d files", load.file_count - rejected_count)
    file_stats_df = manifest_df.join(load.stored_counts(), FILE_COLUMNS, "left").fillna(
        0, ["record_count"]
    )
    return IngestReport(file_stats_df, rejected_runs, rejected_df)


def find_incomplete_runs(
    landing_df: DataFrame, expected_runs: Iterable[date] = ()
) -> dict[str, list[str]]:
    """Return the missing entities for each incomplete run."""
    entity_set = F.collect_set(
        F.when(F.col("entity").isin(ENTITY_NAMES), F.col("entity"))
    )
    present = {str(run): [] for run in expected_runs} | dict(
        landing_df.groupBy("run_date").agg(entity_set).collect()
    )
    missing = {
        run: sorted(set(ENTITY_NAMES) - set(names))
        for run, names in sorted(present.items())
    }
    return {run: names for run, names in missing.items() if names}


class BronzeLoad:
    """An idempotent load of a fixed set of file versions into bronze.

    Each chunk of a landing file is written by one task to a single Parquet file, so it is
    committed atomically. An interrupted load is therefore safe to retry: chunks that are already
    in bronze are skipped.
    """

    def __init__(self, lake: Lakehouse, files: DataFrame):
        self._lake = lake
        self.files = checkpoint(files.select(*FILE_COLUMNS))
        file_counts = self.files.groupBy("entity", "run_date").count().collect()
        entities_by_name = {entity.name: entity for entity in ENTITIES}
        self._entities = {entities_by_name.get(row.entity) for row in file_counts}
        self._runs = sorted({row.run_date for row in file_counts})
        self.file_count = sum(row["count"] for row in file_counts)

    def stored_counts(self) -> DataFrame:
        """Return the bronze record count for each file version in this load's runs."""
        return (
            self._lake.ingested(self._runs)
            .groupBy(*FILE_COLUMNS)
            .agg(F.count("*").alias("record_count"))
        )

    def latest_stored_time(self) -> datetime:
        """Return the latest `ingested_at` in this load's runs. Rows from other runs cannot tie on `run_date`."""
        times_df = union_all(
            self._lake.bronze(entity, self._runs).select("ingested_at")
            for entity in self._entities
        )
        return _EPOCH + timedelta(
            microseconds=times_df.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
            or 0
        )

    def write(
        self, landing_df: DataFrame, clock: datetime, refuse_collisions: bool = False
    ) -> tuple[DataFrame, int]:
        """Append records not yet in bronze, scanning `landing_df` once. Returns the rejected files and their count."""
        spark = self._lake.spark
        rejected_df = self.files.withColumn("problem", F.lit("")).limit(0)
        if not self.file_count:
            return rejected_df, 0
        pending_df = broadcast_if_small(self.files, self.file_count)
        files_df = landing_df.filter(F.col("run_date").isin(self._runs)).join(
            pending_df, FILE_COLUMNS, "left_semi"
        )
        error = (
            F.coalesce("problem", _header_collision_error())
            if refuse_collisions
            else F.col("problem")
        )

        with workspace(spark) as stage:
            csv_files = CsvFiles(files_df, stage)
            rejected_count = self._register_columns(
                csv_files.files.withColumn("problem", error)
            )
            if rejected_count:
                rejected_df = checkpoint(
                    csv_files.files.select(
                        *FILE_COLUMNS, error.alias("problem")
                    ).dropna()
                )
                for file in rejected_df.take(20):
                    log.warning(
                        "refusing %s, which %s (one of %d)",
                        file.source_file,
                        file.problem,
                        rejected_count,
                    )

            chunks_df, ingested_df = csv_files.chunks.filter(
                error.isNull()
            ), self._lake.ingested(self._runs)
            if self._lake.ingested_folders(self._runs):
                chunks_df = stage(
                    chunks_df.join(
                        ingested_df.select(*CHUNK_KEY).distinct(),
                        CHUNK_KEY,
                        "left_anti",
                    )
                )

            def append_entity(entity: Entity | None) -> None:
                self._append(
                    entity,
                    csv_files.records(
                        entity.name if entity else UNREGISTERED, chunks_df
                    ),
                    clock,
                )

            run_concurrently(spark, append_entity, self._entities)
        return rejected_df, rejected_count

    def _register_columns(self, files: DataFrame) -> int:
        """Add new columns from valid files to the bronze schema before writing. Returns the rejected file count."""
        names = F.when(
            F.isnull("problem"),
            F.array_except(
                "header", frames.literal_array(["", *_RESERVED_NAMES], "string")
            ),
        )
        grouped = files.select(
            "entity", "problem", F.explode_outer(names).alias("name")
        ).groupBy("entity", "name")
        rows = grouped.agg(F.count("problem").alias("refused")).collect()
        for entity in filter(None, self._entities):
            self._lake.add_bronze_columns(
                entity,
                (row.name for row in rows if row.name and row.entity == entity.name),
            )
        return sum(row.refused for row in rows)

    def _append(
        self, entity: Entity | None, records_df: DataFrame, clock: datetime
    ) -> None:
        """Append records for one entity, or all unregistered entities if None. Unmapped values go to `extra_fields`."""
        if entity:
            columns = self._lake.bronze_columns(entity)
            output_path = self._lake.bronze_folder(entity)
            partition_cols = ["run_date"]
        else:
            columns, output_path, partition_cols = (
                [],
                self._lake.bronze_path,
                ["entity", "run_date"],
            )
        data_cols = [value_of(name).alias(stored_name(name)) for name in columns]
        data_cols.append(unmapped_fields(columns).alias("extra_fields"))
        lineage_cols = [
            "source_file",
            "file_size",
            "file_mod_time",
            "chunk",
            F.lit(clock).alias("ingested_at"),
        ]
        options = {
            "maxRecordsPerFile": 0,
            # Use a unique staging directory so the commit does not publish files left behind by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer = (
            records_df.filter("is_record")
            .select(*data_cols, *lineage_cols, *partition_cols)
            .write.options(**options)
        )
        writer.parquet(output_path, "append", partitionBy=partition_cols)


def _header_collision_error() -> Column:
    """Return an error message if the header has duplicate or reserved column names, otherwise null."""
    names = F.concat(
        F.array_remove("header", ""), frames.literal_array(_RESERVED_NAMES, "string")
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names), "has column names that collide"
    )
