"""Predict order lead time and late delivery risk at purchase time.

Both models are trained on orders purchased before a cutoff date and score the delivered orders
purchased on or after it, so every prediction can be evaluated against the actual outcome.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions import dates, money
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import checkpoint

# Lead times that are negative or exceed this limit are treated as data errors.
MAX_LEAD_DAYS = 365

# Prior weight, in orders, that shrinks sellers with little history toward the global mean.
_SELLER_PRIOR_ORDERS = 2
_STATE_SLOTS = 128
_REGULARISATION = 1e-3
_NUMERIC_FEATURES = (
    "promised_days",
    "km",
    "dispatch_limit_days",
    "freight",
    "weight_g",
)


def estimate_lead_times(
    orders: DataFrame, shipments: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_days` for each order on or after `cutoff`, using regression on log lead time.

    Lead times are long-tailed; fitting on the log scale targets the median rather than the mean.
    """
    train_df, test_df = _build_train_test_sets(
        orders, shipments, cutoff, label=F.log1p("lead_time_days")
    )
    if train_df.isEmpty():
        predicted_days = F.zeroifnull("promised_days")
    else:
        test_df = (
            GeneralizedLinearRegression(regParam=_REGULARISATION)
            .fit(train_df)
            .transform(test_df)
        )
        predicted_days = F.expm1("prediction")
    clipped_days = F.least(
        F.greatest(predicted_days, F.lit(0.0)), F.lit(float(MAX_LEAD_DAYS))
    )
    return test_df.select(
        "order_id", "lead_time_days", clipped_days.alias("predicted_days")
    )


def predict_late_risk(
    orders: DataFrame, shipments: DataFrame, cutoff: date
) -> DataFrame:
    """Return `late_probability` for each test order with a promised delivery date, using logistic regression."""
    is_late = F.col("delay_days") > 0
    train_df, test_df = _build_train_test_sets(
        orders.filter(is_late.isNotNull()),
        shipments,
        cutoff,
        label=is_late.cast("double"),
    )
    if train_df.isEmpty():
        probability = F.lit(0.5)
    else:
        # With so few features, Newton's method converges in a few passes; gradient descent needs about a hundred.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARISATION, maxIter=10, tol=1e-2
        )
        test_df = estimator.fit(train_df).transform(test_df)
        probability = F.col("prediction")
    return test_df.select(
        "order_id", is_late.alias("is_late"), probability.alias("late_probability")
    )


def _build_train_test_sets(
    orders: DataFrame, shipments: DataFrame, cutoff: date, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split orders at `cutoff` into train and test sets, with `features` known at purchase time."""
    # An order is delivered when its last item arrives, so use the maximum distance and shipping deadline.
    item_aggs = [
        *(
            F.max(name).alias(name)
            for name in ("customer_state", "km", "shipping_limit_ts")
        ),
        F.sum("weight_g").alias("weight_g"),
        money.total("freight_value").alias("freight_value"),
    ]
    parcels = checkpoint(shipments.groupBy("order_id", "seller_id").agg(*item_aggs))

    is_training = F.col("order_purchase_date") < cutoff
    handling_days = F.datediff("shipped_ts", "purchase_ts")
    labelled_df = checkpoint(
        orders.filter(F.col("lead_time_days").between(0, MAX_LEAD_DAYS))
        .join(parcels.groupBy("order_id").agg(*item_aggs), "order_id", "left")
        .select(
            "order_id",
            "lead_time_days",
            "delay_days",
            label.alias("label"),
            is_training.alias("is_training"),
            F.when(
                is_training & handling_days.between(0, MAX_LEAD_DAYS),
                F.log1p(handling_days),
            ).alias("handling"),
            "customer_state",
            "km",
            "weight_g",
            F.col("freight_value").cast("double").alias("freight"),
            F.datediff("estimated_ts", "purchase_ts").alias("promised_days"),
            F.datediff("shipping_limit_ts", "purchase_ts").alias("dispatch_limit_days"),
            dates.is_holiday_month(F.month("order_purchase_date"))
            .cast("double")
            .alias("holiday"),
        )
    )
    output_cols = [
        "order_id",
        "lead_time_days",
        "delay_days",
        "promised_days",
        "is_training",
        "label",
        "features",
    ]
    features_df = checkpoint(
        _with_features(_with_seller_dispatch_delay(labelled_df, parcels)).select(
            *output_cols
        )
    )
    return features_df.filter("is_training"), features_df.filter(~F.col("is_training"))


def _with_seller_dispatch_delay(df: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add `pace`, the slowest seller's smoothed excess log handling time on training orders (leave-one-out)."""
    global_mean = df.agg(F.avg("handling")).first()[0] or 0.0
    excess = F.col("handling") - global_mean
    handling_times = lookup_join(
        parcels.select("order_id", "seller_id"),
        df.select("order_id", "handling"),
        "order_id",
    )
    seller_stats = handling_times.groupBy("seller_id").agg(
        F.sum(excess).alias("excess"), F.count(excess).alias("orders")
    )
    other_order_count = F.col("orders") - excess.isNotNull().cast("int")
    delay = (F.col("excess") - F.zeroifnull(excess)) / (
        other_order_count + _SELLER_PRIOR_ORDERS
    )
    max_delays = (
        lookup_join(handling_times, seller_stats, "seller_id")
        .groupBy("order_id")
        .agg(F.max(F.zeroifnull(delay)).alias("pace"))
    )
    return df.join(max_delays, "order_id", "left").fillna(0.0, "pace")


def _with_features(df: DataFrame) -> DataFrame:
    """Add the `features` vector, imputing null numeric features with 0 and adding missing-value indicators."""
    features = {}
    for name in _NUMERIC_FEATURES:
        features[f"log_{name}"] = F.log1p(F.greatest(name, F.lit(0)))
        features[f"no_{name}"] = F.col(name).isNull().cast("double")
    features["root_km"] = F.sqrt(F.zeroifnull("km"))
    # Interaction terms: on long routes, seller delay matters less and seasonality matters more.
    features["pace_by_km"] = F.col("pace") * features["root_km"]
    features["holiday_by_km"] = F.col("holiday") * features["root_km"]

    state_hasher = FeatureHasher(
        inputCols=["customer_state"], outputCol="state", numFeatures=_STATE_SLOTS
    )
    assembler = VectorAssembler(
        inputCols=[*features, "pace", "holiday", "state"], outputCol="features"
    )
    return assembler.transform(state_hasher.transform(df.withColumns(features)))
