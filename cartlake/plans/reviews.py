"""Review sentiment analysis by delivery status and by term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import rules, text
from cartlake.operators.joins import lookup_join


def sentiment_by_delivery(reviews: DataFrame, logistics: DataFrame) -> DataFrame:
    """Count reviews by delivery status and sentiment, with each sentiment's share within the status."""
    status = "delivery_status_detail"
    return (
        lookup_join(reviews, logistics, "order_id")
        .groupBy(status, "sentiment")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if("has_comment").alias("commented_reviews"),
        )
        .withColumn(
            "share_of_status",
            F.col("review_count")
            / F.sum("review_count").over(Window.partitionBy(status)),
        )
    )


def terms_by_sentiment(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute document frequency by sentiment for terms found in at least `min_reviews` rated reviews."""
    rated_reviews = reviews.filter(rules.star_rating(F.col("review_score")).isNotNull())
    terms = F.array_distinct(text.words(F.col("review_comment_message")))
    return (
        rated_reviews.select("sentiment", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.count_if(F.col("sentiment") == label).alias(
                    f"{label.lower()}_reviews"
                )
                for label in rules.SENTIMENTS
            ),
        )
        .filter(F.col("review_count") >= min_reviews)
        .withColumn("negative_share", F.col("negative_reviews") / F.col("review_count"))
    )
