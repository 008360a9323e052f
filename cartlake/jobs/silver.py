"""Load the silver layer: cast, deduplicate and upsert each entity, and quarantine rows with null keys."""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import (
    AUDIT_COLUMNS,
    PASSTHROUGH_ENTITIES,
    SILVER_ENTITIES,
    Entity,
)
from cartlake.jobs import catalog
from cartlake.operators.joins import union_all
from cartlake.operators.merge import append_new, merge_versions
from cartlake.plans import silver
from cartlake.session import run_concurrently
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.raw import ALL_RUNS
from cartlake.sources.table import Progress, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingRun:
    """A bronze run whose row count (`rows`) exceeds the count already merged (`merged_before`)."""

    run_date: str
    rows: int
    merged_before: int


@dataclass(frozen=True)
class SilverReport:
    # Runs that were new or had new rows, for each entity with bronze data.
    due_runs: dict[Entity, list[PendingRun]]
    # Entities with no bronze data yet.
    skipped: list[Entity]

    @property
    def merged_runs(self) -> dict[Entity, list[str]]:
        return {
            entity: [run.run_date for run in runs]
            for entity, runs in self.due_runs.items()
        }


def load_silver(
    lake: Lakehouse,
    entities: Sequence[Entity] = SILVER_ENTITIES,
    runs_before: date | None = None,
    ingested_before: datetime | None = None,
) -> SilverReport:
    """Incrementally load silver from bronze, optionally limited to rows before a run date or ingestion time.

    The first load creates the layer and its tables. Each table tracks the files and row count it has processed
    for every run. Only runs whose files changed are counted, and only runs with new rows are merged, so a no-op
    load opens no bronze files and writes nothing. The manifest is not used, so streamed and unlogged rows are
    also picked up.
    """
    available = [entity for entity in entities if lake.has_bronze(entity)]
    skipped = [entity for entity in entities if entity not in available]
    for entity in skipped:
        log.warning("skipping %s, which has no bronze data", entity.name)
    lake.create_layers()

    def read_bronze(entity: Entity, runs: Sequence[str]) -> DataFrame:
        df = lake.bronze(entity, None if ALL_RUNS in runs else runs)
        df = df.filter(F.col("run_date") < str(runs_before)) if runs_before else df
        return (
            df.filter(F.col("ingested_at") < F.lit(ingested_before))
            if ingested_before
            else df
        )

    # List files before reading, so that any arriving mid-load cause their run to be processed again next time.
    cutoffs = "".join(
        f" before {cutoff}" for cutoff in (runs_before, ingested_before) if cutoff
    )
    files = {
        entity: {
            run: state + cutoffs for run, state in lake.bronze_files(entity).items()
        }
        for entity in available
    }
    saved = {entity: lake.silver(entity).progress() for entity in available}
    changed = {
        e: [
            run
            for run, state in files[e].items()
            if saved[e].get(f"files/{run}") != state
        ]
        for e in available
    }
    stale_entities = [
        entity
        for entity in available
        if changed[entity] or _needs_schema_update(lake, entity)
    ]
    bronze_dfs = {
        entity: read_bronze(entity, changed[entity]) for entity in stale_entities
    }
    # Quarantine before merging, because a run is not reprocessed once its merge is published.
    pre_merge_tasks = [
        lambda: _find_pending_runs(bronze_dfs, saved),
        lambda: quarantine(lake, bronze_dfs),
    ]
    pending_runs, _ = run_concurrently(lake.spark, operator.call, pre_merge_tasks)
    report = SilverReport(pending_runs, skipped)

    def merge_pending_runs(entity: Entity) -> None:
        progress = {f"files/{run}": state for run, state in files[entity].items()}
        progress |= {
            f"rows/{run.run_date}": str(run.rows) for run in report.due_runs[entity]
        }
        batch_df = bronze_dfs[entity].filter(
            F.col("run_date").isin(report.merged_runs[entity])
        )
        merge_entity(lake, entity, batch_df, {**saved[entity], **progress})
        log.info(
            "merged %d runs into silver %s", len(report.due_runs[entity]), entity.name
        )

    run_concurrently(lake.spark, merge_pending_runs, stale_entities)
    catalog.refresh_views(
        lake, [tables.QUARANTINE, *(tables.SILVER[entity] for entity in available)]
    )
    return report


def rebuild_silver(
    lake: Lakehouse, entities: Sequence[Entity] = SILVER_ENTITIES
) -> SilverReport:
    """Load silver, then fully rebuild it from bronze. Use this after a business rule changes."""
    report = load_silver(lake, entities)

    def rebuild(entity: Entity) -> None:
        table = lake.silver(entity)
        table.replace(
            _with_merge_version(
                silver.deduplicate(entity, lake.bronze(entity), settle_ties=True), table
            )
        )

    run_concurrently(lake.spark, rebuild, report.due_runs)
    catalog.refresh_views(lake, [tables.SILVER[entity] for entity in report.due_runs])
    return report


def merge_entity(
    lake: Lakehouse,
    entity: Entity,
    bronze_df: DataFrame,
    progress: Progress | None = None,
) -> None:
    """Merge bronze rows into the entity's silver table. An older record version never overwrites a newer one."""
    table = lake.silver(entity)
    versions = silver.build_versions(entity, bronze_df)
    merge_versions(
        table,
        _with_merge_version(versions, table),
        silver.precedence(entity, versions.columns),
        progress,
    )


def quarantine(lake: Lakehouse, bronze_dfs: Mapping[Entity, DataFrame]) -> None:
    """Quarantine rows with a null key, which a merge can never match. Rows are written once per file ingestion."""
    if bronze_dfs:
        rejected_df = union_all(
            silver.rejected_rows(entity, df) for entity, df in bronze_dfs.items()
        )
        append_new(
            lake.table(tables.QUARANTINE),
            rejected_df,
            identity=["entity", *AUDIT_COLUMNS],
        )


def _with_merge_version(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's next version number as a column, which gold uses for change detection."""
    return df.withColumn(tables.MERGED_IN, F.lit(table.version_number() + 1))


def _needs_schema_update(lake: Lakehouse, entity: Entity) -> bool:
    """Return whether the table is missing or lacks a passthrough column, such as one added by a file with no rows."""
    version = lake.silver(entity).current()
    required_columns = (
        lake.bronze_columns(entity) if entity in PASSTHROUGH_ENTITIES else []
    )
    return version is None or not set(required_columns) <= set(version.schema.names)


def _find_pending_runs(
    bronze_dfs: Mapping[Entity, DataFrame], saved: Mapping[Entity, Progress]
) -> dict[Entity, list[PendingRun]]:
    """Find runs with unmerged rows in one aggregation over all entities. Assumes bronze is append-only."""
    pending_runs = {entity.name: [] for entity in saved}
    if bronze_dfs:
        progress = {entity.name: saved[entity] for entity in bronze_dfs}
        runs = union_all(
            df.select(F.lit(entity.name).alias("entity"), "run_date")
            for entity, df in bronze_dfs.items()
        )
        for name, run, row_count in sorted(
            runs.groupBy("entity", "run_date").count().collect()
        ):
            if row_count > (merged_count := int(progress[name].get(f"rows/{run}", 0))):
                pending_runs[name].append(PendingRun(run, row_count, merged_count))
    return {entity: pending_runs[entity.name] for entity in saved}
