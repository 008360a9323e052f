"""Analytical queries on revenue, assortment, buyers, logistics and reviews."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import CATEGORY_TRANSLATION
from cartlake.functions.dates import CALENDAR_START
from cartlake.marketplace import Marketplace
from cartlake.plans import (
    assortment,
    baskets,
    buyers,
    geography,
    logistics,
    revenue,
    reviews,
)
from cartlake.queries.common import REPORTING_CLOCK, REPORTING_DATE


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily item count, order count and revenue."""
    market = Marketplace.open(spark, data_dir)
    return revenue.sales_calendar(market.fact_sales, market.dim_date)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day, month-to-date and prior-year values."""
    market = Marketplace.open(spark, data_dir)
    return revenue.daily_trend(market.fact_sales, market.dim_date)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, distinct orders and revenue by year, customer state and category, with all subtotals."""
    market = Marketplace.open(spark, data_dir)
    return revenue.revenue_cube(
        market.fact_sales, market.customer_addresses, market.dim_product
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's monthly share of the amount paid and its installment usage."""
    market = Marketplace.open(spark, data_dir)
    return revenue.payment_mix(market.payments, market.orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per category by merchandise value, with their share of the category total."""
    market = Marketplace.open(spark, data_dir)
    return assortment.top_products(market.fact_sales, market.dim_product)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative share of sales value: A (first 80%), B (next 15%) or C (the rest)."""
    return assortment.abc_classes(Marketplace.open(spark, data_dir).fact_sales)


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekend and holiday-season sales value by English category name and year."""
    market = Marketplace.open(spark, data_dir)
    return assortment.category_seasonality(
        market.fact_sales, market.dim_product, market.silver(CATEGORY_TRANSLATION)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and sellers that account for about 0.5% or more of all items, with approximate counts."""
    return assortment.best_sellers(Marketplace.open(spark, data_dir).items)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, late dispatches, cancellations, late deliveries and mean rating per seller."""
    market = Marketplace.open(spark, data_dir)
    return assortment.seller_scorecard(
        market.sellers, market.orders, market.items, market.reviews
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.bought_together(Marketplace.open(spark, data_dir).items)


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of repeated co-purchases, for bundling and shared stocking."""
    return baskets.copurchase_groups(Marketplace.open(spark, data_dir).items)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the graph of repeated co-purchases; products central to baskets score highest."""
    return baskets.copurchase_rank(Marketplace.open(spark, data_dir).items)


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM) before `as_of`."""
    market = Marketplace.open(spark, data_dir)
    return buyers.rfm_scores(market.orders, market.items, market.customers, as_of)


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort of new buyers that orders again in each later month."""
    market = Marketplace.open(spark, data_dir)
    return buyers.cohort_retention(market.orders, market.customers)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and approximate distinct buyer counts by month and state, with totals."""
    market = Marketplace.open(spark, data_dir)
    return buyers.distinct_buyers(market.orders, market.customers)


def delivery_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate and median lead time per lane (seller state to customer state)."""
    market = Marketplace.open(spark, data_dir)
    return logistics.lane_performance(
        market.orders, market.items, market.sellers, market.customers
    )


def freight_by_distance_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight by shipping distance (250 km buckets) and weight class."""
    market = Marketplace.open(spark, data_dir)
    return logistics.freight_by_distance(market.shipments(market.zip_positions))


def fulfilment_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of order approval, handling and transit durations, in hours."""
    return logistics.stage_durations(Marketplace.open(spark, data_dir).orders)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail lead times per customer state, for setting promised delivery dates."""
    market = Marketplace.open(spark, data_dir)
    return logistics.lead_time_percentiles(market.orders, market.customers)


def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count open and overdue orders at the end of each calendar day before `as_of`."""
    orders = Marketplace.open(spark, data_dir).orders
    return logistics.open_order_backlog(
        orders, CALENDAR_START, as_of - timedelta(days=1)
    )


def seller_coverage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers within 50 km of each customer zip prefix, with the distance to the nearest."""
    market = Marketplace.open(spark, data_dir)
    return geography.seller_coverage(
        market.customers, market.sellers, market.zip_positions
    )


def sentiment_by_delivery_status(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORTING_CLOCK
) -> DataFrame:
    """Return the distribution of review sentiment by delivery status."""
    market = Marketplace.open(spark, data_dir, clock)
    return reviews.sentiment_by_delivery(market.reviews, market.fact_logistics)


def review_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts by sentiment and the share of negative reviews for each comment term."""
    return reviews.terms_by_sentiment(Marketplace.open(spark, data_dir).reviews)
