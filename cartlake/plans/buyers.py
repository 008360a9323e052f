"""Buyer activity over time. Each order has its own `customer_id`; `customer_unique_id` identifies the buyer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import dates, money, rules, sketches
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import checkpoint, stage
from cartlake.operators.ranking import distribution
from cartlake.sources import frames

BUYER_KEY = "customer_unique_id"

_SCORE_BUCKETS = 5


def _buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders in the calendar range that have a known buyer, adding buyer key, state and `purchase_month`."""
    buyers = customers.filter(F.col(BUYER_KEY).isNotNull()).select(
        "customer_id", BUYER_KEY, "customer_state"
    )
    matched_orders = lookup_join(
        orders.filter(dates.in_calendar("order_purchase_date")), buyers, "customer_id"
    )
    return matched_orders.withColumn(
        "purchase_month", F.trunc("order_purchase_date", "month")
    )


def rfm_metrics(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    as_of: date,
    amount: Column,
) -> DataFrame:
    """Compute each buyer's `recency_days`, `frequency` and `spend` (total item `amount`) over orders before `as_of`."""
    order_totals = items.groupBy("order_id").agg(money.total(amount).alias("value"))
    orders_with_totals = orders.filter(F.col("order_purchase_date") < as_of).join(
        order_totals, "order_id", "left"
    )
    return (
        _buyer_orders(orders_with_totals, customers)
        .groupBy(BUYER_KEY)
        .agg(
            F.datediff(F.lit(as_of), F.max("order_purchase_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.zeroifnull(F.sum("value")).alias("spend"),
        )
    )


def rfm_scores(
    orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score each buyer by quintile (1 to 5) on recency, frequency and monetary value. Ties share a score."""
    non_canceled_orders = orders.filter(
        ~F.col("order_status").eqNullSafe(rules.CANCELED)
    )
    metrics = rfm_metrics(
        non_canceled_orders,
        items,
        customers,
        as_of,
        F.col("price") + F.col("freight_value"),
    )
    buyers = checkpoint(
        metrics.withColumn(
            "monetary", money.round_to_cents(F.col("spend")).cast("double")
        ).drop("spend")
    )

    # Negate recency so that higher is always better and all three measures can be ranked in one pass.
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    measure_values = buyers.select(
        *(measure.cast("double").alias(name) for name, measure in measures.items())
    )
    ranks = distribution(
        measure_values.unpivot([], list(measures), "measure", "merit"),
        ["measure"],
        "merit",
    )
    count_below = F.col("running_count") - F.col("count")
    score = (
        F.call_function("div", count_below * _SCORE_BUCKETS, F.col("total_count")).cast(
            "int"
        )
        + 1
    )
    score_lookup = stage(ranks.select("measure", "merit", score.alias("score")))

    scored = buyers
    for name, measure in measures.items():
        measure_scores = score_lookup.filter(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        scored = lookup_join(
            scored.withColumn("merit", measure.cast("double")), measure_scores, "merit"
        ).drop("merit")
    return scored


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    active_months = (
        _buyer_orders(orders, customers).groupBy(BUYER_KEY, "purchase_month").count()
    )
    # Both windows stay small: each buyer here, and each cohort below, has at most one row per calendar month.
    cohorts = active_months.withColumn(
        "cohort_month", F.min("purchase_month").over(Window.partitionBy(BUYER_KEY))
    )
    months_since = (
        F.months_between("purchase_month", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    return (
        cohorts.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
    )


def distinct_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and approximate distinct buyers by month and state. Null marks a total over all months or states.

    Totals are computed by merging the per-group sketches, so each order is read and hashed only once.
    """
    dimensions = ["purchase_month", "customer_state"]
    metrics = ["order_count", "approx_buyers"]
    cube = (
        _buyer_orders(orders, customers.filter(F.col("customer_state").isNotNull()))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("orders"),
            sketches.distinct_sketch(F.col(BUYER_KEY)).alias("buyers"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("orders").alias("order_count"),
            sketches.distinct_count(F.col("buyers")).alias("approx_buyers"),
        )
    )
    # A cube over empty input has no grand total row, so add a zero row to guarantee one.
    zero_row = frames.from_rows(
        orders.sparkSession,
        [dict.fromkeys(metrics, 0)],
        "order_count long, approx_buyers long",
    )
    combined = cube.unionByName(zero_row, allowMissingColumns=True)
    return combined.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
