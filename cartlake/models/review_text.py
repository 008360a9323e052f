"""Sentiment classification and topic modelling for review text."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import rules, text
from cartlake.operators.dedup import top_per_group
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import checkpoint, stage
from cartlake.sources import frames

_TOPIC_SMOOTHING = 0.3
_TERMS_PER_TOPIC = 8
# Maximum number of hash buckets. A larger vocabulary causes collisions, but no words are dropped.
_MAX_VOCAB_SIZE = 1 << 20
# Words in more than this fraction of comments are treated as stop words, regardless of language.
_MAX_DOC_FREQUENCY = 0.1
_TOPIC_SCHEMA = (
    "topic int, top_terms string, review_month date, review_count bigint, "
    "topic_share double, mean_review_score double, negative_share double"
)


def _tokenize_review() -> Column:
    """Return the distinct words in the review title and message."""
    full_text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    return F.array_distinct(text.words(full_text)).alias("words")


def predict_sentiment(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Predict sentiment with naive Bayes for each commented review outside the training set.

    The model is trained on rated reviews created before `cutoff`. The result contains later reviews,
    whose `score_sentiment` serves as ground truth, and unrated reviews, which have no label.
    """
    is_rated = rules.star_rating(F.col("review_score")).isNotNull()
    comments = checkpoint(
        reviews.filter("has_comment").select(
            "review_id",
            F.when(is_rated, F.col("sentiment")).alias("score_sentiment"),
            rules.is_true(is_rated & (F.col("created_at") < cutoff)).alias(
                "is_training"
            ),
            _tokenize_review(),
        )
    )
    train_df = comments.filter("is_training")
    inference_df = comments.filter(~F.col("is_training"))
    class_stats = sorted(
        train_df.groupBy("score_sentiment")
        .agg(F.count("*"), F.sum(F.size("words")))
        .collect()
    )
    if not any(word_count for _, _, word_count in class_stats):
        return inference_df.select(
            "review_id",
            "score_sentiment",
            F.lit("Neutral").alias("predicted_sentiment"),
        )

    # The model is stored as a table with one row per word, so it scales to any vocabulary size.
    count_aggs = (
        F.count_if(F.col("score_sentiment") == label).alias(label)
        for label, _, _ in class_stats
    )
    term_counts = stage(
        train_df.withColumn("word", F.explode("words")).groupBy("word").agg(*count_aggs)
    )
    vocab_size = term_counts.count()

    def score_class(label: str, review_count: int, word_count: int) -> Column:
        # Sum as decimals so that identical texts get the same score regardless of summation order.
        log_likelihood = F.sum(
            F.log((F.col(label) + 1) / (word_count + vocab_size)).cast("decimal(18,12)")
        )
        return F.struct(
            (F.zeroifnull(log_likelihood) + math.log(review_count)).alias("score"),
            F.lit(label).alias("label"),
        )

    predicted_label = F.array_max(F.array(*(score_class(*row) for row in class_stats)))[
        "label"
    ]
    tokens_with_counts = lookup_join(
        inference_df.withColumn("word", F.explode_outer("words")),
        term_counts,
        "word",
        "left",
    )
    return tokens_with_counts.groupBy("review_id", "score_sentiment").agg(
        predicted_label.alias("predicted_sentiment")
    )


def topic_trends(
    reviews: DataFrame, num_topics: int = 6, iterations: int = 20
) -> DataFrame:
    """Return each topic's top terms, with its share of comments and rating metrics per month.

    Each comment is assigned its most probable topic. Comments with no vocabulary words get topic 0.
    """
    comments = checkpoint(
        reviews.filter("has_comment").select(
            "review_id",
            F.trunc("created_at", "month").alias("review_month"),
            rules.star_rating(F.col("review_score")).alias("stars"),
            _tokenize_review(),
        )
    )
    comment_count = comments.count()
    if not comment_count:
        return frames.empty(reviews.sparkSession, _TOPIC_SCHEMA)

    tokens = comments.select("review_id", F.explode("words").alias("word"))
    max_doc_count = max(2, int(comment_count * _MAX_DOC_FREQUENCY))
    vocabulary = stage(
        tokens.groupBy("word")
        .count()
        .filter(F.col("count").between(2, max_doc_count))
        .select("word")
    )
    topic_labels = [""] * (num_topics + 1)
    topic = F.lit(0)
    if vocab_size := vocabulary.count():
        documents = (
            lookup_join(tokens, vocabulary, "word")
            .groupBy("review_id")
            .agg(F.collect_list("word").alias("words"))
        )
        num_features = min(1 << (16 * vocab_size).bit_length(), _MAX_VOCAB_SIZE)
        features_df = checkpoint(
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=num_features
            ).transform(documents)
        )
        model = _fit_mixture(
            features_df,
            num_topics,
            iterations,
            _TOPIC_SMOOTHING * vocab_size / num_features,
        )
        assignments = model.transform(features_df).selectExpr(
            "review_id", "words", "int(prediction) + 1 AS topic"
        )
        term_counts = (
            assignments.select("topic", F.explode("words").alias("word"))
            .groupBy("topic", "word")
            .count()
        )
        top_terms = top_per_group(
            term_counts, ["topic"], [F.desc("count"), F.asc("word")], _TERMS_PER_TOPIC
        )
        term_rows = sorted(top_terms.select("topic", "position", "word").collect())
        topic_labels = [
            " ".join(row.word for row in term_rows if row.topic == topic_id)
            for topic_id in range(num_topics + 1)
        ]
        comments = comments.join(assignments.drop("words"), "review_id", "left")
        topic = F.zeroifnull("topic")

    monthly_stats = comments.groupBy(topic.alias("topic"), "review_month").agg(
        F.count("*").alias("review_count"),
        F.avg("stars").alias("mean_review_score"),
        F.avg((F.col("stars") < rules.NEUTRAL_SCORE).cast("int")).alias(
            "negative_share"
        ),
    )
    return monthly_stats.select(
        "topic",
        F.lit(topic_labels)[F.col("topic")].alias("top_terms"),
        "review_month",
        "review_count",
        (
            F.col("review_count")
            / F.sum("review_count").over(Window.partitionBy("review_month"))
        ).alias("topic_share"),
        "mean_review_score",
        "negative_share",
    )


def _fit_mixture(
    comments: DataFrame, num_topics: int, iterations: int, smoothing: float
) -> NaiveBayesModel:
    """Fit a multinomial mixture model by expectation maximisation (Nigam et al., 2000).

    Comments are too short to contain multiple topics, as latent Dirichlet allocation assumes. Each
    iteration is one aggregation that refits naive Bayes to the previous model's topic probabilities.
    """
    estimator = NaiveBayes(weightCol="weight", smoothing=smoothing)
    # Initialise from one word per comment rather than randomly, so topics stay separated at any data size.
    initial_topic = F.pmod(
        F.array_min(
            F.transform(_term_indices(), lambda term_index: F.hash(term_index))
        ),
        F.lit(num_topics),
    )
    model = estimator.fit(
        comments.withColumns({"label": initial_topic, "weight": F.lit(1.0)})
    )
    topic_weights = F.posexplode(vector_to_array(F.col("probability"))).alias(
        "label", "weight"
    )
    for _ in range(iterations):
        model = estimator.fit(
            model.transform(comments)
            .select("features", topic_weights)
            .filter(F.col("weight") > 0)
        )
    return model


def _term_indices() -> Column:
    return F.unwrap_udt("features")["indices"]
