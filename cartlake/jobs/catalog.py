"""Register lakehouse tables in the Spark catalog for SQL queries and BI tools."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from cartlake import tables
from cartlake.functions.names import quote_identifier
from cartlake.session import run_concurrently
from cartlake.sources.files import Folder, partition_value
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.table import Table, Version
from cartlake.tables import TableSpec

DEFAULT_PREFIX = "shop"


def register_tables(
    lake: Lakehouse,
    prefix: str = DEFAULT_PREFIX,
    specs: Iterable[TableSpec] = tables.ALL,
) -> list[str]:
    """Create the schemas `<prefix>_meta`, `_silver` and `_gold`, with a view for each existing table.

    The prefix is persisted in the lakehouse, so later batch and streaming jobs update the views to the table
    versions they write. Views are updated atomically, so readers see either the old version or the new one.
    Registration is idempotent. Returns the view names.
    """
    if not re.fullmatch(r"[A-Za-z0-9]\w*", prefix, re.ASCII):
        raise ValueError(f"a schema name cannot start with {prefix!r}")
    prefix_dir = _prefixes(lake)
    if not prefix_dir.exists(prefix):
        prefix_dir.publish_text(prefix, "")
    return _create_views(lake, prefix, specs)


def refresh_views(lake: Lakehouse, specs: Iterable[TableSpec] = tables.ALL) -> None:
    """Refresh the views for the given tables under every registered schema prefix."""
    specs = list(specs)
    for prefix in _prefixes(lake).list():
        _create_views(lake, prefix, specs)


def view_name(prefix: str, spec: TableSpec) -> str:
    return f"{prefix}_{spec.layer.lstrip('_')}.{spec.name}"


def _prefixes(lake: Lakehouse) -> Folder:
    return Folder(lake.spark, f"{lake.root}/_meta/catalog")


def _create_views(
    lake: Lakehouse, prefix: str, specs: Iterable[TableSpec]
) -> list[str]:
    spark = lake.spark
    root = Folder(lake.spark, lake.root).uri
    for schema in (f"{prefix}_{layer}" for layer in ("meta", "silver", "gold")):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_sql_literal(f'{root}/_meta/schemas/{schema}')}"
        )

    def create_or_update_view(spec: TableSpec) -> str:
        table = lake.table(spec)
        view = view_name(prefix, spec)
        version = table.current()
        comment = f"{table.path} as published at {version.published_at.isoformat()}"
        if (
            not spark.catalog.tableExists(view)
            or spark.catalog.getTable(view).description != comment
        ):
            external_table = _register_external_table(
                table, version, f"{prefix}_meta.{spec.name}"
            )
            columns = ", ".join(
                quote_identifier(name)
                for name in version.schema.names
                if name not in spec.hidden
            )
            select_sql = f"SELECT {columns} FROM {external_table} WHERE {_version_predicate(table, version)}"
            if spark.catalog.tableExists(view):
                # Use ALTER VIEW because replacing drops the view first, which could break concurrent readers.
                spark.sql(f"ALTER VIEW {view} AS {select_sql}")
                spark.sql(
                    f"ALTER VIEW {view} SET TBLPROPERTIES ('comment' = {_sql_literal(comment)})"
                )
            else:
                spark.sql(
                    f"CREATE VIEW {view} COMMENT {_sql_literal(comment)} AS {select_sql}"
                )
        return view

    return run_concurrently(
        spark,
        create_or_update_view,
        [spec for spec in specs if lake.table(spec).exists()],
    )


def _register_external_table(table: Table, version: Version, base_name: str) -> str:
    """Register an external table over the data files of all versions, partitioned by write, and return its name."""
    partition_cols = ["write", *filter(None, [table.partition_column])]
    column_types = dict.fromkeys(partition_cols, "string")
    column_types |= {
        field.name: field.dataType.simpleString() for field in version.schema
    }
    columns = ", ".join(
        f"{quote_identifier(column)} {data_type}"
        for column, data_type in column_types.items()
    )
    location = _sql_literal(Folder(table.spark, table.data_path).uri)
    ddl = f"({columns}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {location}"
    # Include a hash of the DDL in the name so a location or schema change never requires dropping a table.
    external_table = f"{base_name}_files_{hashlib.sha256(ddl.encode()).hexdigest()[:8]}"
    table.spark.sql(f"CREATE TABLE IF NOT EXISTS {external_table} {ddl}")
    table.spark.catalog.recoverPartitions(external_table)
    return external_table


def _version_predicate(table: Table, version: Version) -> str:
    """Build a predicate on partition columns only, so partition pruning skips files from other versions."""
    write_ids, partition_keys = [], []
    for folder in version.folders:
        write_id, *partition_values = map(partition_value, folder.split("/"))
        if partition_values:
            partition_keys.append(_sql_literal(write_id + (partition_values[0] or "")))
        else:
            write_ids.append(_sql_literal(write_id))
    predicate = f"write IN ({', '.join(write_ids)})"
    if partition_keys:
        predicate += f" OR concat_ws('', write, string({table.partition_column})) IN ({', '.join(partition_keys)})"
    return predicate


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
