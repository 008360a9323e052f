"""Build the gold layer from the stored silver tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from cartlake import tables
from cartlake.functions.dates import CALENDAR_END, CALENDAR_START, midnight
from cartlake.jobs import catalog
from cartlake.jobs.touched import INPUTS, IncrementalBuilder, get_sales_for_orders
from cartlake.marketplace import Marketplace
from cartlake.operators.lineage import checkpoint
from cartlake.operators.merge import upsert
from cartlake.plans import gold
from cartlake.session import run_concurrently
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.table import Progress, Table
from cartlake.tables import TableSpec

log = logging.getLogger(__name__)


def build_gold(
    lake: Lakehouse,
    specs: Iterable[TableSpec] = tables.STAR_SCHEMA,
    clock: datetime | None = None,
    incremental: bool = False,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> dict[TableSpec, DataFrame]:
    """Overwrite the date dimension for `start` to `end` and upsert the other tables, creating any that are missing.

    Open orders are evaluated as of `clock` (default: now). Each table records that timestamp and the silver versions
    it was built from. An `incremental` build recomputes only the rows affected since then, and skips tables whose
    inputs are unchanged. Returns the changed rows of each upserted table.
    """
    specs, clock = list(specs), (clock or datetime.now(UTC)).astimezone(UTC)
    market = Marketplace(lake.create_layers(), clock)

    def build_table(spec: TableSpec) -> DataFrame | None:
        table = lake.table(spec)
        inputs = (
            {"days": f"{start} to {end}"}
            if spec == tables.DIM_DATE
            else _get_input_versions(lake, spec, clock)
        )
        previous_inputs = table.progress() if incremental else {}
        if inputs and inputs == previous_inputs:
            return None
        log.info("building gold %s", spec.name)
        if spec == tables.DIM_DATE:
            return table.replace(gold.dim_date(lake.spark, start, end), inputs)
        if inputs and _can_run_incrementally(inputs, previous_inputs):
            updates_df = checkpoint(
                IncrementalBuilder(lake, previous_inputs, clock).derive(spec)
            )
            return upsert(table, updates_df, sparse=True, progress=inputs)
        return upsert(table, market.derive(spec), progress=inputs)

    changes = run_concurrently(lake.spark, build_table, specs)
    catalog.refresh_views(lake, specs)
    return {spec: df for spec, df in zip(specs, changes) if df is not None}


def upsert_sales(lake: Lakehouse, changed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Upsert sales for each `order_id` in `changed_dfs`, or all sales on the first load. Return the changed rows."""
    sales_table = lake.table(tables.FACT_SALES)
    market = Marketplace(lake)
    if not sales_table.exists():
        return upsert(sales_table, market.derive(tables.FACT_SALES))
    return upsert(
        sales_table, checkpoint(get_sales_for_orders(market, changed_dfs)), sparse=True
    )


def restate(lake: Lakehouse, spec: TableSpec, run_date: date) -> Table:
    """Write a separate point-in-time snapshot of a gold table as of the `run_date` run, evaluated at midnight."""
    as_of_market = Marketplace(
        lake, midnight(run_date), runs_before=run_date + timedelta(days=1)
    )
    table = lake.table(tables.as_of_spec(spec, run_date))
    table.replace(as_of_market.derive(spec))
    return table


def _get_input_versions(lake: Lakehouse, spec: TableSpec, clock: datetime) -> Progress:
    """Return the silver versions and clock a table depends on, or an empty dict if an input exists only in bronze."""
    versions = {entity: lake.silver(entity).version_number() for entity in INPUTS[spec]}
    if any(
        lake.has_bronze(entity) for entity, version in versions.items() if not version
    ):
        return {}
    clock_input = {"clock": clock.isoformat()} if spec == tables.FACT_LOGISTICS else {}
    return {
        entity.name: str(version) for entity, version in versions.items()
    } | clock_input


def _can_run_incrementally(current: Progress, previous: Progress) -> bool:
    """Return whether the set of inputs is unchanged and no silver table was reset to a lower version."""
    entities = current.keys() - {"clock"}
    return current.keys() == previous.keys() and all(
        int(current[name]) >= int(previous[name]) for name in entities
    )
