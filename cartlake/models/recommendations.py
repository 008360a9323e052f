"""Recommend products using association rules mined from nearby purchases in buyers' histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.dedup import top_per_group
from cartlake.operators.graph import symmetrize_edges
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import stage
from cartlake.operators.ranking import with_row_number

# Purchases at these offsets in a buyer's history count as co-occurring. On held-out purchases this performs
# as well as pairing all of a buyer's products, and the cost stays linear even for high-volume buyers.
_STEP_OFFSETS = (1, 2)
# Rule thresholds: support is a buyer count, and confidence is a share of the antecedent's buyers.
_MIN_SUPPORT = 2
_MIN_CONFIDENCE = 0.02
# Added to a product's buyer count so that a few purchases of a rare product do not inflate confidence.
_SHRINKAGE_BUYERS = 20


def recommend(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    cutoff: date,
    top_k: int = 5,
) -> DataFrame:
    """Return the `top_k` products not yet purchased for each buyer with purchases before `cutoff`.

    A product's score is its share of all buyers plus the confidence of every rule linking one of the
    buyer's products to it. For a buyer of n products, a product without a rule can only qualify if it is
    in the top n + `top_k` best sellers, so the result is equivalent to scoring the whole catalogue.
    """
    purchases = stage(
        _build_purchase_history(
            orders.filter(F.col("order_purchase_date") < cutoff), items, customers
        )
    )
    buyers_per_product = purchases.groupBy("product").agg(F.count("*").alias("buyers"))
    popularity = stage(
        with_row_number(
            buyers_per_product, [], [F.desc("buyers"), F.asc("product")], "rank"
        )
    )

    antecedents = purchases.withColumnRenamed("product", "premise")
    rule_candidates = lookup_join(
        antecedents, _mine_association_rules(purchases, popularity), "premise"
    ).select("buyer", "product", "confidence")
    step = F.col("step")
    ranks = F.sequence(F.when(step == 1, 1).otherwise(step + top_k), step + top_k)
    best_sellers = lookup_join(
        purchases.select("buyer", F.explode(ranks).alias("rank")), popularity, "rank"
    )
    candidates = (
        rule_candidates.union(best_sellers.select("buyer", "product", F.lit(0)))
        .groupBy("buyer", "product")
        .agg(F.sum("confidence").alias("confidence"))
        .join(purchases, ["buyer", "product"], "left_anti")
    )

    buyer_count = max(purchases.filter(step == 1).count(), 1)
    score = F.col("confidence") + _to_fixed_point(F.col("buyers") / buyer_count)
    recommendations = top_per_group(
        lookup_join(candidates, popularity, "product"),
        ["buyer"],
        [score.desc(), F.asc("rank")],
        top_k,
    )
    return recommendations.select(
        F.col("buyer").alias("customer_unique_id"),
        "position",
        F.col("product").alias("product_key"),
    )


def _build_purchase_history(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per `buyer` and `product`, with `step` as its 1-based position by first purchase."""
    sort_key = F.struct(
        "purchase_ts", "order_id", F.length("order_item_id"), "order_item_id"
    )
    first_purchases = (
        lookup_join(items, lookup_join(orders, customers, "customer_id"), "order_id")
        .groupBy(
            F.col("customer_unique_id").alias("buyer"),
            F.col("product_id").alias("product"),
        )
        .agg(F.min(sort_key).alias("moment"))
        .dropna(subset=["buyer", "product"])
    )
    return with_row_number(first_purchases, ["buyer"], [F.asc("moment")], "step").drop(
        "moment"
    )


def _mine_association_rules(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return `premise` -> `product` rules from co-occurring purchases, with `confidence` scaled by 1e9.

    A purchase co-occurs with at most four others, so an antecedent has at most 4 / `_MIN_CONFIDENCE` rules.
    """
    earlier_steps = F.explode(
        F.array(*(F.col("step") - offset for offset in _STEP_OFFSETS))
    )
    later_purchases = purchases.select(
        "buyer", earlier_steps.alias("step"), F.col("product").alias("b")
    )
    pairs = purchases.join(later_purchases, ["buyer", "step"]).select(
        F.col("product").alias("a"), "b"
    )
    pair_counts = (
        symmetrize_edges(pairs)
        .toDF("premise", "product")
        .groupBy("premise", "product")
        .count()
    )
    antecedent_counts = popularity.select(F.col("product").alias("premise"), "buyers")
    confidence = F.col("count") / (F.col("buyers") + _SHRINKAGE_BUYERS)
    return (
        lookup_join(
            pair_counts.filter(F.col("count") >= _MIN_SUPPORT),
            antecedent_counts,
            "premise",
        )
        .filter(confidence >= _MIN_CONFIDENCE)
        .select("premise", "product", _to_fixed_point(confidence).alias("confidence"))
    )


def _to_fixed_point(fraction: Column) -> Column:
    """Convert a fraction to a fixed-point integer so that sums do not depend on row order."""
    return F.floor(fraction * 1e9)
