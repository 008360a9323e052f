"""Segment buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.lineage import checkpoint
from cartlake.plans.buyers import BUYER_KEY, rfm_metrics
from cartlake.session import run_concurrently

_RFM_COLUMNS = ("recency_days", "frequency", "spend")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_buyers(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    as_of: date,
    num_segments: int = 4,
) -> DataFrame:
    """Return each buyer's RFM metrics before `as_of` and k-means segment, numbered by descending spend.

    The metrics are heavy-tailed and on different scales, so they are log-transformed and standardised for k-means.
    """
    rfm_df = rfm_metrics(
        orders, items, customers, as_of, F.when(F.col("price") > 0, F.col("price"))
    )
    buyers = checkpoint(rfm_df.withColumn("spend", F.col("spend").cast("double")))
    moments = buyers.agg(
        *(
            F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in _RFM_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in moments):
        return buyers.withColumn("segment", F.lit(1))

    scaled_cols = (
        (F.log1p(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(_RFM_COLUMNS, moments)
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled_cols)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, tol=1e-2).fit(features_df)

    model = min(
        run_concurrently(buyers.sparkSession, fit, _SEEDS),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroid_spend = [
        centroid[_RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster_id: -centroid_spend[cluster_id]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        BUYER_KEY, *_RFM_COLUMNS, segment.alias("segment")
    )
