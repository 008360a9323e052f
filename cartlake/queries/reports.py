"""Standard business report queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.marketplace import Marketplace
from cartlake.plans import reports
from cartlake.queries.common import REPORTING_CLOCK


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per calendar month, latest first."""
    market = Marketplace.open(spark, data_dir)
    return reports.monthly_revenue(market.fact_sales, market.dim_date)


def report_delivery_sla(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORTING_CLOCK
) -> DataFrame:
    """Return order count and mean delay by delivery status and speed class, for purchases since 2017."""
    return reports.delivery_sla(Marketplace.open(spark, data_dir, clock).fact_logistics)


def report_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by merchandise value, with their average ticket size."""
    market = Marketplace.open(spark, data_dir)
    return reports.top_categories(market.fact_sales, market.dim_product)


def report_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per customer state, highest revenue first."""
    market = Marketplace.open(spark, data_dir)
    return reports.revenue_by_state(market.fact_sales, market.customer_addresses)


def report_premium_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty high-ticket items purchased on a weekend, by value."""
    market = Marketplace.open(spark, data_dir)
    return reports.premium_weekend(
        market.fact_sales, market.dim_date, market.customer_addresses
    )
