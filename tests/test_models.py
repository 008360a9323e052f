"""Tests that models are accurate on holdout data after the cutoff and return a prediction for every row."""

import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.entities import ORDER_REVIEWS
from cartlake.marketplace import Marketplace
from cartlake.models import delivery
from cartlake.models.demand import forecast_total_demand
from cartlake.models.recommendations import recommend
from cartlake.models.review_text import predict_sentiment
from cartlake.models.tariff import fit_tariff
from cartlake.queries import models
from cartlake.queries.common import CUTOFF
from tests.support import (
    assert_same_rows,
    create_df,
    make_bronze_row,
    select,
    write_extract,
)

USABLE_ORDERS = "FROM newest_orders WHERE lead_time_days BETWEEN 0 AND 365"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, large_dir, sample_dir):
    """Return whether the dataset has a learnable signal; the edge-case data in odd_dir is random."""
    return data_dir in (large_dir, sample_dir)


def test_late_delivery_risk(spark, data_dir, has_signal):
    rows = models.late_delivery_risk(spark, data_dir).collect()
    holdout_sql = f"SELECT order_id, delay_days > 0 {USABLE_ORDERS} AND purchase_ts >= '{CUTOFF}' AND delay_days IS NOT NULL"
    assert_same_rows((row[:2] for row in rows), select(data_dir, holdout_sql))
    assert all(0 <= row.late_probability <= 1 for row in rows)
    if has_signal:
        late, on_time = (
            [row.late_probability for row in rows if row.is_late == label]
            for label in (True, False)
        )
        area_under_roc = (np.sign(np.subtract.outer(late, on_time)).mean() + 1) / 2
        assert area_under_roc >= 0.70


def test_lead_time_estimate(spark, data_dir, has_signal):
    rows = models.lead_time_estimate(spark, data_dir).collect()
    holdout_sql = (
        f"SELECT order_id, lead_time_days {USABLE_ORDERS} AND purchase_ts >= '{CUTOFF}'"
    )
    assert_same_rows((row[:2] for row in rows), select(data_dir, holdout_sql))
    assert all(0 <= row.predicted_days <= delivery.MAX_LEAD_DAYS for row in rows)
    if has_signal:
        ((median,),) = select(
            data_dir,
            f"SELECT median(lead_time_days) {USABLE_ORDERS} AND purchase_ts < '{CUTOFF}'",
        )
        absolute_error = sum(abs(actual - predicted) for _, actual, predicted in rows)
        assert absolute_error <= 0.9 * sum(
            abs(row.lead_time_days - median) for row in rows
        )


def test_lead_time_estimate_has_no_target_leakage(spark, odd_dir):
    market = Marketplace.open(spark, odd_dir)
    shipments_df = market.shipments(market.zip_positions)
    is_scored = (F.col("order_purchase_date") >= CUTOFF) & F.col(
        "lead_time_days"
    ).between(0, 365)
    overrides = {"order_status": "lost", "lead_time_days": 99, "delay_days": 50}
    overrides |= dict.fromkeys(
        ["approved_ts", "shipped_ts", "delivered_ts"], F.col("purchase_ts")
    )
    altered_df = market.orders.withColumns(
        {c: F.when(is_scored, v).otherwise(F.col(c)) for c, v in overrides.items()}
    )

    baseline_df, actual_df = (
        delivery.estimate_lead_times(df, shipments_df, CUTOFF)
        for df in (market.orders, altered_df)
    )
    assert baseline_df.count() > 5
    assert_same_rows(
        baseline_df.drop("lead_time_days"), actual_df.drop("lead_time_days")
    )


def test_slow_or_distant_second_seller_increases_lead_time_estimate(spark):
    days = F.expr("int(3 + 12 * (id % 2) + 10 * (id % 3))")
    purchase_ts = F.expr("timestamp(if(id < 600, '2017-06-01', '2018-06-01'))")
    orders_df = spark.range(603).withColumns(
        {"order_id": F.col("id"), "lead_time_days": days, "delay_days": F.lit(0)}
    )
    orders_df = orders_df.withColumns(
        dict.fromkeys(
            ["purchase_ts", "estimated_ts", "order_purchase_date"], purchase_ts
        )
    )
    orders_df = orders_df.withColumn(
        "shipped_ts", F.date_add(purchase_ts, F.expr("int(12 * (id % 2))"))
    )
    items = [(n, ["quick", "slow"][n % 2], 10.0 + 900 * (n % 3)) for n in range(600)]
    items += [
        *((n, "quick", 10.0) for n in (600, 601, 602)),
        (601, "slow", 10.0),
        (602, "quick", 1800.0),
    ]
    constant_columns = {
        "customer_state": F.lit("XL"),
        "weight_g": F.lit(0),
        "freight_value": F.lit(0.0),
    }
    shipments_df = create_df(
        spark, "order_id long, seller_id string, km double", items
    ).withColumns(constant_columns)
    shipments_df = shipments_df.withColumn(
        "shipping_limit_ts", F.lit(None).cast("timestamp")
    )

    predicted = dict(
        delivery.estimate_lead_times(orders_df, shipments_df, CUTOFF)
        .drop("lead_time_days")
        .collect()
    )
    assert min(predicted[601], predicted[602]) > 1.5 * predicted[600]


def test_freight_tariff_matches_least_squares_fit(spark, any_dir):
    sales_sql = "SELECT 1, weight_g / 1000, km, freight FROM routed_items WHERE weight_g > 0 AND freight > 0"
    sales = np.array(select(any_dir, sales_sql), dtype=float).reshape(-1, 4)
    expected = (0, None, None, None, None)
    if len(sales):
        coefficients, (residual,), *_ = np.linalg.lstsq(sales[:, :3], sales[:, 3])
        expected = (
            len(sales),
            *coefficients.tolist(),
            float(np.sqrt(residual / len(sales))),
        )
    assert_same_rows(models.freight_tariff_fit(spark, any_dir), [expected])


@pytest.mark.parametrize(
    "grams",
    [lambda n: 100, lambda n: 300 * n],
    ids=["one weight", "weight follows distance"],
)
def test_tariff_is_null_for_collinear_features(spark, grams):
    sales = [(grams(n), 7.1 * n, 5.0 + n % 4) for n in range(1, 30)]
    sales_df = create_df(
        spark, "weight_g int, km double, freight_value double", sales
    ).repartition(7)
    assert_same_rows(fit_tariff(sales_df), [(len(sales), None, None, None, None)])


def test_review_sentiment(spark, data_dir, has_signal):
    rows = models.review_sentiment_model(spark, data_dir).collect()
    holdout_sql = f"""
        SELECT review_id, if(score BETWEEN 1 AND 5, sentiment, NULL) AS rated FROM newest_reviews
        WHERE has_comment AND (rated IS NULL OR created_at IS NULL OR created_at >= '{CUTOFF}')
    """
    assert_same_rows((row[:2] for row in rows), select(data_dir, holdout_sql))
    assert {row.predicted_sentiment for row in rows} <= {
        "Negative",
        "Neutral",
        "Positive",
    }
    if has_signal:
        labeled_rows = [row for row in rows if row.score_sentiment]
        majority_baseline = max(
            Counter(row.score_sentiment for row in labeled_rows).values()
        ) / len(labeled_rows)
        assert (
            statistics.mean(
                actual == predicted for _, actual, predicted in labeled_rows
            )
            >= majority_baseline + 0.08
        )


def test_sentiment_model_retains_rare_terms_in_large_vocabulary(spark):
    # Synthetic reviews: 270,000 words occur once per class (positive and negative), and two occur once in training.
    word_expr = "translate(string(id DIV 2 * 1000 + n), '0123456789', 'abcdefghij')"
    message_expr = f"array_join(transform(sequence(0, 999), n -> {word_expr}), ' ')"
    filler_df = spark.range(540).selectExpr("id", message_expr, "id % 2 * 4 + 1")
    rare_term_rows = [
        (-1, "superb", 5),
        (-2, "awful", 1),
        (-3, "superb", None),
        (-4, "awful", None),
    ]
    reviews_df = create_df(
        spark,
        "review_id long, review_comment_message string, review_score long",
        rare_term_rows,
    ).union(filler_df)
    reviews_df = reviews_df.selectExpr(
        "*",
        "'' AS review_comment_title",
        "true AS has_comment",
        "date'2017-01-01' AS created_at",
        "if(review_score = 5, 'Positive', 'Negative') AS sentiment",
    )
    assert_same_rows(
        predict_sentiment(reviews_df, CUTOFF),
        [(-3, None, "Positive"), (-4, None, "Negative")],
    )


def test_review_topics_account_for_every_comment(spark, any_dir):
    monthly_df = (
        models.review_topics(spark, any_dir)
        .groupBy("review_month")
        .sum("review_count", "topic_share")
    )
    expected_sql = """
        SELECT date_trunc('month', created_at)::DATE, count(*), 1::DOUBLE
        FROM newest_reviews WHERE has_comment GROUP BY ALL
    """
    assert_same_rows(monthly_df, select(any_dir, expected_sql))


def test_review_topics_separate_negative_and_positive_reviews(spark, tmp_path):
    # Synthetic comments: each samples three of its topic's 40 words. The first three topics are negative.
    rng, reviews = np.random.default_rng(3), []
    for i in range(1200):
        topic = "abcdef"[i % 6]
        message = " ".join(topic * (1 + n) for n in rng.choice(40, 3, replace=False))
        score = "1" if topic < "d" else "5"
        reviews.append(
            make_bronze_row(
                review_id=f"r{i}",
                review_score=score,
                review_comment_message=f"the {message}",
            )
        )

    topics = models.review_topics(
        spark, write_extract(tmp_path, {ORDER_REVIEWS: reviews})
    ).collect()
    assert not any("the" in row.top_terms.split() for row in topics)
    assert (
        sum(
            row.review_count * max(row.negative_share, 1 - row.negative_share)
            for row in topics
        )
        > 0.75 * 1200
    )


def test_product_recommendations(spark, data_dir, has_signal):
    purchases_sql = f"""
        SELECT customer_unique_id, product_id, date_key < '{CUTOFF}'
        FROM sold_items JOIN newest_customers USING (customer_id)
        WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND date_key IS NOT NULL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for buyer, product, is_training in select(data_dir, purchases_sql):
        (train if is_training else holdout)[buyer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    for buyer, rank, product in models.product_recommendations(
        spark, data_dir
    ).collect():
        assert (
            buyer in train and product in buyer_counts and product not in train[buyer]
        )
        recommended[buyer][product] = rank
    for buyer, products in train.items():
        assert (
            sorted(recommended[buyer].values())
            == [1, 2, 3, 4, 5][: len(buyer_counts) - len(products)]
        )

    if has_signal:
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        baseline_hits = sum(
            not holdout[b].isdisjoint(
                islice((p for p in popular if p not in train[b]), 5)
            )
            for b in train
        )
        assert (
            sum(not holdout[buyer].isdisjoint(recommended[buyer]) for buyer in train)
            >= 1.1 * baseline_hits
        )


def test_recommends_unpurchased_products_to_bulk_buyers_without_pair_explosion(spark):
    # Generating all product pairs for either buyer would produce over a billion rows.
    products_df = spark.range(50_000).select(
        F.col("id").cast("string").alias("product_id")
    )
    unpurchased = {"a": ["1", "2"], "b": ["3"]}
    baskets = [
        products_df.filter(~F.col("product_id").isin(ids)).select(F.lit(b), "*")
        for b, ids in unpurchased.items()
    ]
    items_df = (
        baskets[0]
        .union(baskets[1])
        .toDF("order_id", "product_id")
        .withColumn("order_item_id", F.col("product_id"))
    )
    schema = "order_id string, customer_id string, purchase_ts timestamp, order_purchase_date date"
    orders_df = create_df(
        spark,
        schema,
        [(buyer, buyer, "2017-05-01", "2017-05-01") for buyer in unpurchased],
    )
    customers_df = create_df(
        spark,
        "customer_id string, customer_unique_id string",
        zip(unpurchased, unpurchased),
    )
    assert_same_rows(
        recommend(orders_df, items_df, customers_df, CUTOFF),
        [("a", 1, "1"), ("a", 2, "2"), ("b", 1, "3")],
    )


def test_category_demand_forecast(spark, data_dir):
    first_week = date(2018, 4, 2)
    week = timedelta(weeks=1)
    weekly_units_sql = """
        SELECT product_category_name, date_trunc('week', date_key)::DATE, count(*)
        FROM sold_items JOIN newest_products USING (product_id)
        WHERE date_key >= '2016-01-01' AND product_category_name IS NOT NULL GROUP BY ALL
    """
    units = Counter({row[:2]: row[2] for row in select(data_dir, weekly_units_sql)})
    train = {key: count for key, count in units.items() if key[1] < first_week}
    keys = {
        (category, first_week + n * week) for category, _ in train for n in range(8)
    }

    rows = models.category_demand_forecast(spark, data_dir).collect()
    assert_same_rows((row[:3] for row in rows), [(*key, units[key]) for key in keys])
    assert all(0 <= row.forecast_units < np.inf for row in rows)
    if sum(train.values()) >= 4000:
        actual, forecast = np.array([row[2:] for row in rows]).T
        naive_forecast = np.array(
            [units[row.category, first_week - week] for row in rows]
        )
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.4)
        assert np.abs(forecast - actual).sum() < np.abs(naive_forecast - actual).sum()


def test_total_demand_forecast_captures_holiday_seasonality():
    first_week = date(2018, 10, 15)
    months = [(first_week + timedelta(weeks=n, days=3)).month for n in range(-80, 0)]
    series = [200 if month >= 11 else 100 for month in months]
    assert forecast_total_demand(series, first_week, 4) == pytest.approx(
        [100, 100, 200, 200]
    )


def test_buyer_segments(spark, data_dir, has_signal):
    rfm_sql = """
        SELECT customer_unique_id, DATE '2018-07-01' - max(order_purchase_date), count(DISTINCT order_id),
            coalesce(sum(price) FILTER (price > 0), 0)::DOUBLE
        FROM buyer_orders LEFT JOIN newest_items USING (order_id) WHERE order_purchase_date < '2018-07-01' GROUP BY ALL
    """
    rows = models.buyer_segments(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in rows), select(data_dir, rfm_sql))
    assert {row.segment for row in rows} == ({1, 2, 3, 4} if rows else set())
    if has_signal:
        features = np.log1p([row[1:4] for row in rows])
        segments = np.array([row.segment for row in rows])
        clusters = [
            features[segments == segment] / features.std(axis=0)
            for segment in (1, 2, 3, 4)
        ]
        assert sum(
            cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
        ) <= 0.45 * 3 * len(rows)
