"""Gold tables built from silver: a star schema with four dimensions and two fact tables, plus an order mart."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import GEOLOCATION, ORDER_ITEMS
from cartlake.functions import dates, money, rules
from cartlake.operators.joins import lookup_join

# Maps silver column names to their names in the star schema.
GOLD_NAMES = {
    "customer_id": "customer_key",
    "product_id": "product_key",
    "seller_id": "seller_key",
    "order_purchase_date": "date_key",
    "product_category_name": "category",
    "price": "sales_amount",
    "freight_value": "freight_amount",
}


def dim_date(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension: one row per day. `day_of_week` ranges from 1 (Sunday) to 7 (Saturday)."""
    if end < start:
        raise ValueError(
            f"the calendar cannot end on {end}, before it starts on {start}"
        )
    date_parts = {
        "year": F.year,
        "month": F.month,
        "day": F.day,
        "quarter": F.quarter,
        "day_of_week": F.dayofweek,
        "day_name": lambda day: F.date_format(day, "EEEE"),
        "is_weekend": dates.is_weekend,
        "is_holiday_season": lambda day: dates.is_holiday_month(F.month(day)),
    }
    return dates.days(spark, start, end).withColumns(
        {name: func("date_key") for name, func in date_parts.items()}
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, sold or not, with its category, weight and size."""
    return products.withColumnsRenamed(GOLD_NAMES).select(
        "product_key",
        "category",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
        "volume_cm3",
        "weight_class",
    )


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per customer, with zip prefix coordinates where available."""
    return _with_coordinates(
        "customer", customers, ["key", "unique_id", "city", "state"], geolocation
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller, with zip prefix coordinates where available."""
    return _with_coordinates("seller", sellers, ["key", "city", "state"], geolocation)


def _with_coordinates(
    role: str, parties: DataFrame, attributes: list[str], geolocation: DataFrame
) -> DataFrame:
    join_key = f"{role}_zip_code_prefix"
    positions = geolocation.select(*GEOLOCATION.keys, "lat", "lng").toDF(
        join_key, f"{role}_lat", f"{role}_lng"
    )
    geocoded = lookup_join(
        parties.withColumnsRenamed(GOLD_NAMES), positions, join_key, "left"
    )
    return geocoded.select(
        *(f"{role}_{attribute}" for attribute in (*attributes, "lat", "lng"))
    )


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    high_ticket_threshold: float = rules.HIGH_TICKET_THRESHOLD,
) -> DataFrame:
    """Build the sales fact table: one row per item with a matching order, regardless of order status."""
    sales = lookup_join(items, orders, "order_id").withColumnsRenamed(GOLD_NAMES)
    price = F.col("sales_amount")
    freight = F.col("freight_amount")
    return sales.select(
        *ORDER_ITEMS.keys,
        "customer_key",
        "product_key",
        "seller_key",
        "date_key",
        price,
        freight,
        (price + freight).alias("total_amount"),
        "order_status",
        rules.is_high_ticket(price, high_ticket_threshold).alias("is_high_ticket"),
    )


def fact_logistics(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Build the logistics fact table: one row per order, with its delivery outcome or, if open, status at `as_of`."""
    lead_time = F.col("lead_time_days")
    delay = F.col("delay_days")
    estimated_ts = F.col("estimated_ts")
    return orders.withColumnsRenamed(GOLD_NAMES).select(
        "order_id",
        "customer_key",
        "date_key",
        "purchase_ts",
        "approved_ts",
        "delivered_ts",
        estimated_ts,
        lead_time,
        delay,
        rules.delivery_status(F.col("order_status"), delay, estimated_ts, as_of).alias(
            "delivery_status_detail"
        ),
        rules.speed_class(lead_time).alias("speed_class"),
    )


def order_summary(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build one denormalized row per order. Detail tables are aggregated by order first to avoid join fan-out."""
    items_agg = items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        money.total("price").cast("double").alias("goods_amount"),
        money.total("freight_value").cast("double").alias("freight_amount"),
    )
    amount = F.col("payment_value")
    payments_agg = payments.groupBy("order_id").agg(
        money.total(amount).cast("double").alias("paid_amount"),
        F.min_by(
            "payment_type", F.struct(amount.isNull(), -amount, "payment_sequential")
        ).alias("main_payment_type"),
    )
    reviews_agg = reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.avg(rules.star_rating(F.col("review_score"))).alias("mean_review_score"),
    )
    joined = (
        orders.join(items_agg, "order_id", "left")
        .join(payments_agg, "order_id", "left")
        .join(reviews_agg, "order_id", "left")
    )
    summary = lookup_join(joined, customers, "customer_id", "left").select(
        "order_id",
        "order_status",
        F.col("order_purchase_date").alias("purchase_date"),
        "customer_unique_id",
        "customer_state",
        *(
            column
            for df in (items_agg, payments_agg, reviews_agg)
            for column in df.columns[1:]
        ),
    )
    return summary.fillna(0, ["item_count", "seller_count", "review_count"])
