"""Compact and vacuum tables to speed up reads and reclaim storage. These jobs never change a table's rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.jobs import catalog
from cartlake.operators import layout
from cartlake.operators.lineage import checkpoint
from cartlake.session import run_concurrently
from cartlake.sources import frames
from cartlake.sources.files import partition_value
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.table import ROWS_PER_FILE, Table
from cartlake.tables import TableSpec

RETENTION = timedelta(hours=168)


def optimize_tables(
    lake: Lakehouse,
    specs: Iterable[TableSpec] = tables.ALL,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Compact each existing table, ordering it by its clustering columns or, if it has none, its first key column."""
    existing_specs = [spec for spec in specs if lake.table(spec).exists()]

    def compact(spec: TableSpec) -> None:
        optimize(
            lake.table(spec), spec.cluster_by or spec.keys[:1], first=first, last=last
        )

    run_concurrently(lake.spark, compact, existing_specs)
    catalog.refresh_views(lake, existing_specs)


def optimize(
    table: Table,
    columns: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Compact each partition, sorting by a single column or Z-ordering by several.

    For a date-partitioned table, `first` and `last` limit the rewrite to that inclusive range. The result is
    published as a new version, so the table stays readable during the rewrite and after a failure.
    """
    base_version, partitions = table.current(), None
    if table.partition_by and (first or last):
        partition_values = filter(
            None, map(partition_value, table.leaf_folders(base_version.folders))
        )
        min_date = str(first or date.min)
        max_date = str(last or date.max)
        partitions = {
            value
            for value in partition_values
            if min_date <= value.partition("_")[0] <= max_date
        }
        if not partitions:
            return
    df = table.placed(table.read(base_version, partitions))
    partition_columns = [table.partition_column] if table.partition_column else []
    if len(columns) > 1:
        clustered_df = layout.z_order(df, partition_columns, columns, table.keys)
    else:
        clustered_df = layout.cluster(df, [*partition_columns, *columns], table.keys)
    table.publish(clustered_df, base_version, partitions, rows_per_file=rows_per_file)


def vacuum_tables(lake: Lakehouse, retention: timedelta = RETENTION) -> None:
    """Delete files this run wrote through `lake` that no version within `retention` references."""
    for table in map(lake.table, tables.ALL):
        table.remove_own_folders(
            unless_in=_get_retained_folders(table, datetime.now(UTC) - retention)
        )


def vacuum(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> DataFrame:
    """Delete files from this run that no version within `retention` references, and report the status of all files.

    Returns each `data_file` with its `file_size` and a `status`: `current`, `retained` for an
    earlier version, `removed`, or `expired`. Only files written through this Table instance are
    deleted. Expired files come from other runs and are reported for external storage lifecycle
    tooling. A recent unreferenced file is `unpublished`, since its write may still be in progress.
    """
    cutoff = (now or datetime.now(UTC)) - retention
    listing_df = table.spark.read.load(
        table.data_path, "binaryFile", recursiveFileLookup="true"
    )
    files_df = checkpoint(listing_df.drop("content"))

    retained_folders = _get_retained_folders(table, cutoff)
    statuses = (
        dict.fromkeys(table.remove_own_folders(unless_in=retained_folders), "removed")
        | dict.fromkeys(retained_folders, "retained")
        | dict.fromkeys(table.leaf_folders(table.current().folders), "current")
    )
    status_rows = (
        {"folder": folder, "status": status} for folder, status in statuses.items()
    )
    default_status = F.when(
        F.col("modificationTime") <= F.lit(cutoff), "expired"
    ).otherwise("unpublished")
    return (
        files_df.withColumn(
            "folder", F.regexp_extract("path", r".*/data/(write=.*)/[^/]+$", 1)
        )
        .join(
            frames.from_rows(table.spark, status_rows, "folder string, status string"),
            "folder",
            "left",
        )
        .select(
            F.col("path").alias("data_file"),
            F.col("length").alias("file_size"),
            F.coalesce("status", default_status).alias("status"),
        )
    )


def _get_retained_folders(table: Table, cutoff: datetime) -> set[str]:
    """Return the leaf folders of every version that was current at any time after `cutoff`."""
    folders: set[str] = set()
    for version in table.history():
        folders.update(version.folders)
        if version.published_at <= cutoff:
            break
    return set(table.leaf_folders(folders))
