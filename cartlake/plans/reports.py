"""The five standard reports built on the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import dates, money, rules
from cartlake.operators.joins import lookup_join

SLA_SINCE = date(2017, 1, 1)


def monthly_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return formatted revenue and order count for each calendar month with sales, latest first."""
    # Each order has one purchase date, so daily order counts can be summed without double counting.
    return (
        daily_sales(sales)
        .join(calendar, "date_key")
        .groupBy("year", "month", "quarter")
        .agg(
            money.format_amount(F.sum("revenue")).alias("total_revenue_brl"),
            F.sum("order_count").alias("total_orders"),
        )
        .orderBy(F.desc("year"), F.desc("month"))
    )


def monthly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate item, order and delivered order counts and numeric revenue for each calendar month with sales."""
    sales_by_month = (
        daily_sales(sales).join(calendar, "date_key").groupBy("year", "month")
    )
    return sales_by_month.agg(
        F.sum("item_count").alias("item_count"),
        F.sum("order_count").alias("total_orders"),
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("revenue").cast("double").alias("total_revenue"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate item, order and delivered order counts and exact revenue for each purchase date with sales."""
    orders = sales.groupBy("date_key", "order_id").agg(
        F.count("*").alias("item_count"),
        F.bool_or(F.col("order_status") == rules.DELIVERED).alias("is_delivered"),
        money.total("total_amount").alias("revenue"),
    )
    return orders.groupBy("date_key").agg(
        F.sum("item_count").alias("item_count"),
        F.count("*").alias("order_count"),
        F.count_if("is_delivered").alias("delivered_orders"),
        F.sum("revenue").alias("revenue"),
    )


def product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales per product: `units` counts items with a non-null price and `gmv` is their exact total."""
    sales_by_product = sales.filter(F.col("product_key").isNotNull()).groupBy(
        "product_key"
    )
    return sales_by_product.agg(
        F.count("sales_amount").alias("units"), money.total("sales_amount").alias("gmv")
    )


def delivery_sla(logistics: DataFrame, since: date = SLA_SINCE) -> DataFrame:
    """Return the order count and the mean delay of late orders by delivery status and speed class."""
    days_late = F.when(F.col("delay_days") > 0, F.col("delay_days"))
    mean_delay = money.rounded_mean(F.sum(days_late), F.count(days_late), 1)
    group_keys = ["delivery_status_detail", "speed_class"]
    return (
        logistics.filter(F.col("date_key") >= since)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("order_count"), mean_delay.alias("avg_delay_days"))
        .orderBy(F.desc("order_count"), *group_keys)
    )


def top_categories(sales: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by gross merchandise value (excluding freight), with their mean item price."""
    return (
        product_sales(sales)
        .join(products, "product_key")
        .groupBy("category")
        .agg(
            F.sum("gmv").alias("gmv"),
            money.rounded_mean(F.sum("gmv"), F.sum("units"), 2).alias("avg_ticket"),
        )
        .orderBy(
            money.round_to_cents(F.col("gmv")).desc(), F.asc_nulls_last("category")
        )
        .limit(limit)
        .withColumn("gmv", F.col("gmv").cast("double"))
    )


def revenue_by_state(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count and revenue per customer state, sorted by numeric revenue before formatting."""
    orders = sales.groupBy("order_id", "customer_key").agg(
        money.total("total_amount").alias("revenue")
    )
    return (
        lookup_join(orders, customers, "customer_key")
        .groupBy("customer_state")
        .agg(F.count("*").alias("num_orders"), F.sum("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("customer_state"))
        .select(
            "customer_state",
            "num_orders",
            money.format_amount(F.col("revenue")).alias("total_revenue"),
        )
    )


def premium_weekend(
    sales: DataFrame, calendar: DataFrame, customers: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top high-ticket items purchased on a Saturday or Sunday, ranked by total amount."""
    # Filter on the fact table's `date_key` rather than the calendar's flag to prune five of every seven partitions.
    premium_sales = sales.filter(
        F.col("is_high_ticket") & dates.is_weekend("date_key")
    ).join(calendar, "date_key")
    return (
        lookup_join(premium_sales, customers, "customer_key")
        .orderBy(
            money.round_to_cents(money.to_decimal("total_amount")).desc(),
            "order_id",
            "order_item_id",
        )
        .select(
            "order_id", "order_item_id", "customer_city", "total_amount", "day_name"
        )
        .limit(limit)
    )
