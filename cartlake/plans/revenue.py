"""Revenue and payment aggregations by day, month and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import dates, money
from cartlake.functions.parsing import read_whole_number
from cartlake.operators.joins import lookup_join
from cartlake.plans.reports import daily_sales

# 52 weeks, so that a day is compared with the same weekday.
_YEAR_AGO_DAYS = 364


def sales_calendar(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the date dimension with daily item count, order count and revenue, zero-filling days without sales."""
    days = dim_date.join(daily_sales(sales), "date_key", "left")
    return days.select(
        *dim_date.columns, "item_count", "order_count", F.col("revenue").cast("double")
    ).fillna(0)


def daily_trend(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and prior-year revenue from the first sale date to the last."""
    # The windows below process one row per calendar day, regardless of sales volume.
    date_window = Window.orderBy("date_key")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sale_date = F.when(F.col("order_count") > 0, F.col("date_key"))
    in_series = F.col("date_key").between(
        F.min(sale_date).over(full_window), F.max(sale_date).over(full_window)
    )
    series = (
        dim_date.join(daily_sales(sales), "date_key", "left")
        .withColumn("in_series", in_series)
        .filter("in_series")
    )

    revenue = F.zeroifnull("revenue")
    metrics = {
        "revenue": revenue,
        "revenue_7d": F.sum(revenue).over(date_window.rowsBetween(-6, 0)),
        "revenue_month_to_date": F.sum(revenue).over(
            date_window.partitionBy("year", "month")
        ),
        "revenue_year_ago": F.lag(revenue, _YEAR_AGO_DAYS).over(date_window),
    }
    return series.select(
        "date_key",
        F.zeroifnull("order_count").alias("order_count"),
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def revenue_cube(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate items, exact distinct orders and revenue by year, state and category, with all subtotals.

    `level` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state and 1 for category.
    An order has one year and one state, so order counts are additive across both. Only category needs
    a separate distinct count, so each sale expands into two rows instead of the eight of a plain cube.
    """
    order_keys = ["order_id", "customer_key", "year"]
    categorised = lookup_join(sales, products, "product_key", "left").withColumn(
        "year", F.year("date_key")
    )
    order_totals = categorised.groupingSets(
        [[*order_keys, "category"], order_keys], *order_keys, "category"
    ).agg(
        F.grouping("category").alias("all_categories"),
        F.count("*").alias("item_count"),
        money.total("total_amount").alias("revenue"),
    )
    base_totals = (
        lookup_join(order_totals, customers, "customer_key", "left")
        .groupBy("year", "customer_state", "category", "all_categories")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    year_state_sets = [["year", "customer_state"], ["year"], ["customer_state"], []]
    grouping_sets = [
        [*dimensions, "category", "all_categories"] for dimensions in year_state_sets
    ]
    level = (
        F.grouping("year") * 4
        + F.grouping("customer_state") * 2
        + F.col("all_categories")
    )
    cube = base_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        level.cast("int").alias("level"),
        F.sum("item_count").alias("item_count"),
        F.sum("orders").alias("order_count"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return cube.select(
        "level",
        "year",
        "customer_state",
        "category",
        "item_count",
        "order_count",
        "revenue",
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each payment type's share of the amount paid and its installment usage, per purchase month."""
    order_months = orders.filter(dates.in_calendar("order_purchase_date")).select(
        "order_id", F.trunc("order_purchase_date", "month").alias("purchase_month")
    )
    installments = F.when(
        F.col("is_installment"), read_whole_number(F.col("payment_installments"))
    )
    monthly_payments = (
        lookup_join(payments, order_months, "order_id")
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.zeroifnull(money.total("payment_value")).alias("paid"),
            F.count(installments).alias("installment_payments"),
            F.avg(installments).alias("mean_installments"),
        )
    )
    return monthly_payments.select(
        "purchase_month",
        "payment_type",
        "payment_count",
        "order_count",
        F.col("paid").cast("double").alias("paid_amount"),
        money.safe_divide(
            F.col("paid"), F.sum("paid").over(Window.partitionBy("purchase_month"))
        ).alias("paid_share"),
        "installment_payments",
        "mean_installments",
    )
