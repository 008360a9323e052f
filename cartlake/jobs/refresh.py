"""Run the end-to-end pipeline: landing files to bronze, silver, gold and the standard reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from cartlake import tables
from cartlake.functions.dates import CALENDAR_END, CALENDAR_START
from cartlake.jobs.bronze import IngestReport, ingest
from cartlake.jobs.gold import build_gold
from cartlake.jobs.silver import SilverReport, load_silver
from cartlake.marketplace import Marketplace
from cartlake.plans import reports
from cartlake.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class RefreshReport:
    bronze: IngestReport
    silver: SilverReport
    # Standard reports by name, as lazy queries over the stored gold tables.
    reports: dict[str, DataFrame]


def refresh(
    lake: Lakehouse,
    landing: DataFrame,
    clock: datetime | None = None,
    expected_runs: Iterable[date] = (),
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> RefreshReport:
    """Load all layers in order, and update the order mart if it exists.

    Open orders are evaluated as of `clock` (default: now). The date dimension, and therefore the monthly and
    weekend reports, covers `start` to `end`. Each layer processes all pending upstream data, not just what this
    call added, so rerunning after a failure at any point produces the same tables.
    """
    clock = clock or datetime.now(UTC)
    bronze_report = ingest(
        lake.create_layers(), landing, expected_runs=expected_runs, outrank_stored=True
    )
    silver_report = load_silver(lake)
    mart_specs = (
        [tables.ORDER_SUMMARY] if lake.table(tables.ORDER_SUMMARY).exists() else []
    )
    build_gold(
        lake,
        [*tables.STAR_SCHEMA, *mart_specs],
        clock,
        incremental=True,
        start=start,
        end=end,
    )
    return RefreshReport(
        bronze_report, silver_report, build_standard_reports(Marketplace(lake, clock))
    )


def build_standard_reports(market: Marketplace) -> dict[str, DataFrame]:
    sales = market.fact_sales
    calendar = market.dim_date
    customers = market.customer_addresses
    return {
        "monthly_sales": reports.monthly_sales(sales, calendar),
        "monthly_revenue": reports.monthly_revenue(sales, calendar),
        "delivery_sla": reports.delivery_sla(market.fact_logistics),
        "top_categories": reports.top_categories(sales, market.dim_product),
        "revenue_by_state": reports.revenue_by_state(sales, customers),
        "premium_weekend": reports.premium_weekend(sales, calendar, customers),
    }
