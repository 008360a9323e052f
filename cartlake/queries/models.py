"""Prediction, forecasting and clustering queries using models trained on historical marketplace data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import GEOLOCATION
from cartlake.marketplace import Marketplace
from cartlake.models import (
    delivery,
    demand,
    recommendations,
    review_text,
    segments,
    tariff,
)
from cartlake.plans import geography
from cartlake.queries.common import CUTOFF, REPORTING_DATE


def _robust_shipments(market: Marketplace) -> DataFrame:
    return market.shipments(geography.robust_positions(market.bronze(GEOLOCATION)))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict late delivery probability at purchase time for orders on or after `cutoff`, with actual outcomes."""
    market = Marketplace.open(spark, data_dir)
    return delivery.predict_late_risk(market.orders, _robust_shipments(market), cutoff)


def lead_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict lead time in days at purchase time for orders on or after `cutoff`, with actual lead times."""
    market = Marketplace.open(spark, data_dir)
    return delivery.estimate_lead_times(
        market.orders, _robust_shipments(market), cutoff
    )


def freight_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fee and per-kilogram and per-kilometre rates to the freight charged."""
    market = Marketplace.open(spark, data_dir)
    return tariff.fit_tariff(market.shipments(market.zip_positions))


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten hub locations close to customers, with the zip prefixes and customers that each serves."""
    market = Marketplace.open(spark, data_dir)
    return geography.delivery_hubs(market.customers, market.zip_positions)


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict sentiment from text for unrated reviews and for reviews on or after `cutoff`."""
    return review_text.predict_sentiment(
        Marketplace.open(spark, data_dir).reviews, cutoff
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from review comments, with monthly share and ratings per topic."""
    return review_text.topic_trends(Marketplace.open(spark, data_dir).reviews)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five products new to each buyer, using a model trained on purchases before `cutoff`."""
    market = Marketplace.open(spark, data_dir)
    return recommendations.recommend(
        market.orders, market.items, market.customers, cutoff
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2018, 4, 2)
) -> DataFrame:
    """Forecast unit demand per category for eight weeks from `first_week`, with actual units sold."""
    market = Marketplace.open(spark, data_dir)
    return demand.forecast_units(market.fact_sales, market.dim_product, first_week)


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value, and use them to assign one of four segments."""
    market = Marketplace.open(spark, data_dir)
    return segments.segment_buyers(market.orders, market.items, market.customers, as_of)
