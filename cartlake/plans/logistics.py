"""Delivery metrics: lead times, shipping distances, freight costs and order backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import dates, money, rules
from cartlake.functions.geo import great_circle_km
from cartlake.operators import ranking
from cartlake.operators.joins import lookup_join

PERCENTILES = (50, 90, 99)

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "approval": ("purchase_ts", "approved_ts"),
    "handling": ("approved_ts", "shipped_ts"),
    "transit": ("shipped_ts", "delivered_ts"),
}


def placed(parties: DataFrame, role: str, positions: DataFrame) -> DataFrame:
    """Return customers or sellers with their state and zip prefix coordinates (null if unknown)."""
    join_key = f"{role}_zip_code_prefix"
    geocoded = lookup_join(
        parties,
        positions.toDF(join_key, f"{role}_lat", f"{role}_lng"),
        join_key,
        "left",
    )
    return geocoded.select(
        *(f"{role}_{attribute}" for attribute in ("id", "state", "lat", "lng"))
    )


def shipments(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Enrich each sold item with its product weight and the seller-to-customer distance `km` (null if unknown)."""
    destinations = lookup_join(
        orders, placed(customers, "customer", positions), "customer_id", "left"
    )
    weights = products.select("product_id", "weight_g", "weight_class")
    origins = lookup_join(
        items, placed(sellers, "seller", positions), "seller_id", "left"
    )
    enriched_items = lookup_join(
        lookup_join(origins, weights, "product_id", "left"), destinations, "order_id"
    )
    return enriched_items.withColumn(
        "km",
        great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )


def freight_by_distance(shipment_items: DataFrame, band_km: int = 250) -> DataFrame:
    """Compute the mean distance and freight cost of `shipments` per distance band and weight class."""
    band = (F.floor(F.col("km") / band_km) * band_km).cast("int").alias("band_start_km")
    return (
        shipment_items.dropna(subset=["km", "freight_value", "weight_class"])
        .groupBy(band, "weight_class")
        .agg(
            F.count("*").alias("item_count"),
            F.avg("km").alias("mean_distance_km"),
            money.safe_divide(money.total("freight_value"), F.count("*")).alias(
                "mean_freight"
            ),
        )
    )


def lane_performance(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the late delivery rate and median lead time of delivered orders per seller and customer state pair."""
    delivered = orders.filter(F.col("order_status") == rules.DELIVERED).dropna(
        subset=["lead_time_days", "delay_days"]
    )
    destinations = lookup_join(
        delivered,
        customers.select("customer_id", "customer_state").dropna(),
        "customer_id",
    )
    origins = lookup_join(
        items, sellers.select("seller_id", "seller_state").dropna(), "seller_id"
    )
    late_count = F.count_if(F.col("delay_days") > 0)
    return (
        lookup_join(
            origins.select("order_id", "seller_state").distinct(),
            destinations,
            "order_id",
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("order_count"),
            late_count.alias("late_orders"),
            (late_count / F.count("*")).alias("late_share"),
            # An exact `median` is cheap here: it keeps one counter per distinct value, and lead times are whole days.
            F.median("lead_time_days").alias("median_lead_days"),
        )
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of each stage's duration in hours, by purchase month."""
    group_keys = ["purchase_month", "stage"]
    durations = (
        orders.filter(dates.in_calendar("order_purchase_date"))
        .select(
            F.trunc("order_purchase_date", "month").alias("purchase_month"),
            *(
                dates.hours_between(*ts_columns).alias(stage)
                for stage, ts_columns in STAGES.items()
            ),
        )
        .unpivot("purchase_month", list(STAGES), "stage", "hours")
        .filter(F.col("hours") >= 0)
    )
    return (
        ranking.distribution(durations, group_keys, "hours")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("order_count"),
            (F.sum(F.col("hours") * F.col("count")) / F.sum("count")).alias(
                "mean_hours"
            ),
            *(
                ranking.percentile_of("hours", percent).alias(f"p{percent}_hours")
                for percent in PERCENTILES
            ),
        )
    )


def lead_time_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery hours per customer state, with at most 0.1% rank error."""
    hours = dates.hours_between("purchase_ts", "delivered_ts")
    delivered = orders.filter((F.col("order_status") == rules.DELIVERED) & (hours >= 0))
    estimates = F.percentile_approx(
        hours, [percent / 100 for percent in PERCENTILES], accuracy=1000
    )
    return (
        lookup_join(delivered, customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *(
                estimates[index].alias(f"p{percent}_hours")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def open_order_backlog(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Count orders opened and closed each day, and those open and overdue at end of day.

    Each order emits a few dated events instead of one row per day it is open. Events are
    aggregated by day, so the running totals only process one row per day.
    """
    opened_date = F.col("order_purchase_date")
    closed_date = F.col("delivered_ts").cast("date")
    eligible_orders = orders.filter(
        ~F.col("order_status").eqNullSafe(rules.CANCELED)
        & opened_date.between(start, end)
        & ~rules.is_true(closed_date < opened_date)
    )
    overdue_from = F.greatest(opened_date, F.date_add("estimated_ts", 1))
    becomes_overdue = F.col("estimated_ts").isNotNull() & ~rules.is_true(
        closed_date <= overdue_from
    )
    event_dates = {
        "opened": opened_date,
        "closed": closed_date,
        "fell_due": F.when(becomes_overdue, overdue_from),
        "caught_up": F.when(becomes_overdue, closed_date),
    }
    daily_counts = (
        eligible_orders.select(
            *(day.alias(event) for event, day in event_dates.items())
        )
        .unpivot([], list(event_dates), "step", "date_key")
        .groupBy("date_key")
        .agg(
            *(F.count_if(F.col("step") == event).alias(event) for event in event_dates)
        )
    )

    def compute_running_balance(inflow_column: str, outflow_column: str) -> Column:
        return F.sum(F.col(inflow_column) - F.col(outflow_column)).over(
            Window.orderBy("date_key")
        )

    days = (
        dates.days(orders.sparkSession, start, end)
        .join(daily_counts, "date_key", "left")
        .fillna(0)
    )
    return days.select(
        "date_key",
        "opened",
        "closed",
        compute_running_balance("opened", "closed").alias("open_orders"),
        compute_running_balance("fell_due", "caught_up").alias("overdue_orders"),
    )
