"""Sales performance reports for products, categories and sellers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import dates, money, rules, sketches
from cartlake.operators.dedup import top_per_group
from cartlake.operators.joins import join_null_safe, lookup_join
from cartlake.operators.lineage import checkpoint
from cartlake.operators.ranking import running_totals
from cartlake.plans.reports import product_sales


def top_products(
    sales: DataFrame, products: DataFrame, per_category: int = 5
) -> DataFrame:
    """Return each category's top products by gross merchandise value (GMV), with their share of category GMV."""
    sold_products = product_sales(sales).filter(F.col("units") > 0)
    with_category = checkpoint(
        sold_products.join(products.select("product_key", "category"), "product_key")
    )
    top_ranked = top_per_group(
        with_category,
        ["category"],
        [money.round_to_cents(F.col("gmv")).desc(), F.asc("product_key")],
        per_category,
    )
    category_totals = with_category.groupBy("category").agg(
        F.sum("gmv").alias("category_gmv")
    )
    return join_null_safe(top_ranked, category_totals, ["category"]).select(
        "category",
        "position",
        "product_key",
        "units",
        F.col("gmv").cast("double"),
        money.safe_divide(F.col("gmv"), F.col("category_gmv")).alias("gmv_share"),
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by GMV and assign ABC classes from the cumulative share of higher-ranked products."""
    products = product_sales(sales).select(
        "product_key",
        money.round_to_cents(F.col("gmv")).alias("gmv"),
        F.lit(1).alias("products"),
    )
    order_by = [F.desc("gmv"), F.asc("product_key")]
    ranked = running_totals(
        products.filter(F.col("gmv") > 0), [], order_by, ["products", "gmv"]
    )
    scaled_preceding_gmv = (F.col("running_gmv") - F.col("gmv")) * 100
    total_gmv = F.col("total_gmv")
    return ranked.select(
        "product_key",
        F.col("running_products").alias("position"),
        F.col("gmv").cast("double"),
        money.safe_divide(F.col("running_gmv"), total_gmv).alias("cumulative_share"),
        rules.case_when(
            {
                "A": scaled_preceding_gmv < total_gmv * a_percent,
                "B": scaled_preceding_gmv < total_gmv * b_percent,
            },
            "C",
        ).alias("abc_class"),
    )


def category_seasonality(
    sales: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Compute total, weekend and holiday GMV and the peak month per English category name and year."""
    valid_sales = sales.filter(
        F.col("sales_amount").isNotNull() & dates.in_calendar("date_key")
    )
    english_names = translations.select(
        F.col("product_category_name").alias("category"),
        "product_category_name_english",
    )
    product_categories = lookup_join(
        products, english_names, "category", "left"
    ).select(
        "product_key",
        F.coalesce("product_category_name_english", "category").alias(
            "category_english"
        ),
    )
    metrics = {
        "items": F.count("*"),
        "value": money.total("sales_amount"),
        "weekend_value": money.total(
            F.when(dates.is_weekend("date_key"), F.col("sales_amount"))
        ),
    }
    monthly_sales = (
        valid_sales.groupBy(
            "product_key",
            F.year("date_key").alias("year"),
            F.month("date_key").alias("month"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(product_categories, "product_key", "left")
        .fillna("unknown", ["category_english"])
        .groupBy("category_english", "year", "month")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    holiday_value = F.when(dates.is_holiday_month(F.col("month")), F.col("value"))
    return monthly_sales.groupBy("category_english", "year").agg(
        F.sum("items").alias("item_count"),
        F.sum("value").cast("double").alias("gmv"),
        F.zeroifnull(F.sum("weekend_value")).cast("double").alias("weekend_gmv"),
        F.zeroifnull(F.sum(holiday_value)).cast("double").alias("holiday_gmv"),
        F.max_by(
            "month", F.struct(money.round_to_cents(F.col("value")), -F.col("month"))
        ).alias("peak_month"),
    )


def best_sellers(items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the products and sellers whose estimated share of all items is at least `min_share`.

    One frequency sketch per task avoids a shuffle by ID. The error is below 0.04% of all items, so the
    default includes every ID with a share of at least 0.5% and none below 0.4%.
    """
    column_sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            sketches.frequency_sketch(F.col(name)).alias("sketch"),
        )
        for name in ("product_id", "seller_id")
    )
    top_k = sketches.most_frequent(F.col("sketch"), limit=math.ceil(1 / min_share) + 1)
    return (
        items.groupBy(sketches.merge_group())
        .agg(F.array(*column_sketches).alias("sketched"), F.count("*").alias("items"))
        .select(F.inline("sketched"), "items")
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("items").alias("total_items"))
        .select(
            "column_name",
            F.inline("top").alias("id_value", "approx_items"),
            "total_items",
        )
        .filter(
            F.col("id_value").isNotNull()
            & (F.col("approx_items") >= F.col("total_items") * min_share)
        )
    )


def seller_scorecard(
    sellers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate sales, late dispatches, cancellations, late deliveries and ratings for every seller."""
    stars = rules.star_rating(F.col("review_score"))
    ratings = reviews.groupBy("order_id").agg(
        F.count(stars).alias("ratings"), F.sum(stars).alias("stars")
    )
    order_outcomes = orders.join(ratings, "order_id", "left").withColumns(
        {
            "is_canceled": F.col("order_status") == rules.CANCELED,
            "is_late": (F.col("order_status") == rules.DELIVERED)
            & (F.col("delay_days") > 0),
        }
    )
    seller_orders = (
        lookup_join(items, order_outcomes, "order_id")
        .groupBy("seller_id", "order_id", "is_canceled", "is_late", "ratings", "stars")
        .agg(
            F.count("*").alias("items"),
            money.total("price").alias("value"),
            F.count_if(F.col("shipped_ts") > F.col("shipping_limit_ts")).alias(
                "late_items"
            ),
        )
    )
    metrics = {
        "item_count": F.sum("items"),
        "gmv": F.sum("value").cast("double"),
        "late_dispatch_items": F.sum("late_items"),
        "order_count": F.count("*"),
        "canceled_orders": F.count_if("is_canceled"),
        "late_orders": F.count_if("is_late"),
        "review_count": F.sum("ratings"),
    }
    seller_metrics = seller_orders.groupBy("seller_id").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_review_score"),
    )
    all_sellers = sellers.select("seller_id").join(seller_metrics, "seller_id", "left")
    return all_sellers.fillna(0, list(metrics)).withColumnRenamed(
        "seller_id", "seller_key"
    )
