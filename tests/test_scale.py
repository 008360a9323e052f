"""Tests of query plan properties that only matter at cluster scale, using small data and lowered thresholds."""

import re
import uuid
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import ORDER_ITEMS, ORDERS, SELLERS
from cartlake.marketplace import Marketplace
from cartlake.operators.dedup import first_per_key
from cartlake.operators.joins import BROADCAST_ROWS, broadcast_if_small, lookup_join
from cartlake.operators.lineage import stage
from cartlake.plans import baskets
from cartlake.queries import catalogue
from cartlake.session import configure, get_checkpoint_dir
from cartlake.sources.table import Table
from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    make_bronze_row,
    settings,
    write_extract,
)

ROWS = 90_000


@pytest.fixture
def as_on_a_cluster(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(ROWS, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    partition_counts = Counter(
        partition_id
        for _, partition_id in df.select("id", F.spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_avoids_skew_of_plain_join(as_on_a_cluster, skewed, how):
    lookup_df = first_per_key(skewed, ["key"], [F.desc("id")]).withColumnRenamed(
        "id", "newest"
    )
    assert largest_task_share(skewed.join(lookup_df, "key", how)) > 0.33
    assert largest_task_share(lookup_join(skewed, lookup_df, "key", how)) < 0.1


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, as_on_a_cluster, skewed, tmp_path
):
    table = Table(spark, str(tmp_path), ["id"], "key")
    # Avoid key 1: it hashes to the same shuffle partition as the hot key and would be split along with it.
    table.replace(skewed.filter("key IN (0, 2)"))
    assert len(table.read(partitions={"0"}).inputFiles()) > 4
    assert len(table.read(partitions={"2"}).inputFiles()) == 1


def max_task_shuffle_read_rows(spark, df):
    """Execute `df` and return the most shuffle records read by any task, according to Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    df.write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    stages = {
        stage_id
        for job in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job).stageIds
    }
    summaries = (
        sc._jsc.sc().statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stages
    )
    return max(
        summary.get().shuffleReadMetrics().readRecords().head()
        for summary in summaries
        if summary.isDefined()
    )


def test_skewed_order_and_seller_keys_are_not_shuffled_to_one_task(
    spark, as_on_a_cluster, tmp_path
):
    ids = [uuid.uuid5(uuid.NAMESPACE_OID, str(n)).hex for n in range(ROWS // 3)]
    hot_key_rows = ROWS // 9
    items = [
        make_bronze_row(
            order_id=ids[n if n % 3 else 0],
            order_item_id=key,
            seller_id=ids[0 if n % 3 == 1 else n % 500],
        )
        for n, key in enumerate(ids)
    ]
    bronze = {
        ORDERS: [make_bronze_row(order_id=key) for key in ids],
        SELLERS: [make_bronze_row(seller_id=key) for key in ids[:500]],
    }
    data_dir = write_extract(tmp_path, bronze | {ORDER_ITEMS: items})
    path = f"{data_dir}/{ORDER_ITEMS.bronze_table}.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=1000)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        sales_df = Marketplace.open(spark, data_dir).derive(tables.FACT_SALES)
        for df in (sales_df, catalogue()["seller_scorecard"](spark, data_dir)):
            assert 0 < max_task_shuffle_read_rows(spark, df) < hot_key_rows / 2


def test_repeated_large_order_is_not_exploded_into_product_pairs(spark):
    size = 50_000
    large_orders_df = spark.range(2 * size).selectExpr("id % 2", "id DIV 2")
    small_order_rows = [
        (order, product) for order in (2, 3, 4) for product in (0, size)
    ] + [(4, size + 1)]
    items_df = create_df(
        spark, "order_id long, product_id long", small_order_rows
    ).union(large_orders_df)
    groups_df = (
        baskets.copurchase_groups(items_df)
        .groupBy("group_key", "group_size", "link_count")
        .count()
    )
    degree_counts = [(size, 1), (size - 1, size - 1), (1, 1)]
    assert_same_rows(
        groups_df,
        [*((0, size + 1, *entry) for entry in degree_counts), (size + 1, 1, 0, 1)],
    )

    # Edge weights from and to: product 0, any other product in the large order, and the product linked only to 0.
    weights = np.array([[0, 2 * (size - 1), 3], [2, 2 * (size - 2), 0], [3, 0, 0]])
    scores = np.full(3, 1 / (size + 1))
    for _ in range(20):
        scores = 0.15 / (size + 1) + 0.85 * weights @ (scores / weights.sum(axis=1))
    ranks_df = (
        baskets.copurchase_rank(items_df)
        .groupBy("link_weight")
        .agg(F.count("*"), size * F.max("score"))
    )
    assert_same_rows(
        ranks_df,
        zip(weights.sum(axis=1).tolist(), [1, size - 1, 1], (size * scores).tolist()),
    )


def test_partial_deduplication_runs_before_shuffle(skewed):
    plan = final_plan(first_per_key(skewed, ["key"], [F.desc("id")]))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_broadcasts_only_when_row_count_is_within_threshold(spark, as_on_a_cluster):
    def get_join_plan(row_count):
        return final_plan(
            spark.range(9).join(broadcast_if_small(spark.range(3), row_count), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(BROADCAST_ROWS)
    assert "BroadcastHashJoin" not in get_join_plan(BROADCAST_ROWS + 1)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("landing_run_check", ["content"]),
        ("landing_pending_files", ["content"]),
        ("report_monthly_revenue", ["product_id", "order_approved_at", "source_file"]),
        ("seller_scorecard", ["review_comment_message", "seller_city"]),
    ],
)
def test_scans_prune_unused_columns(spark, odd_dir, capsys, name, unread):
    catalogue()[name](spark, odd_dir).explain("formatted")
    schemas = " ".join(re.findall("ReadSchema: .*", capsys.readouterr().out))
    assert schemas and not [column for column in unread if column in schemas]


@pytest.mark.parametrize("name", ["landing_reviews_parse", "landing_schema_check"])
def test_file_content_is_split_only_once(spark, odd_dir, capsys, name):
    catalogue()[name](spark, odd_dir).explain()
    assert capsys.readouterr().out.count(r"(?:\r?\n|\z)") == 1


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        assert all(str(tmp_path) in file for file in stage(spark.range(3)).inputFiles())


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_configure_preserves_user_settings(spark):
    with settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        assert (
            configure(spark).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
            == "false"
        )


def test_shuffle_partitions_scale_with_cluster_unless_set_explicitly():
    def get_initial_partitions(user_conf):
        conf = SimpleNamespace(get=user_conf.get, set=user_conf.__setitem__)
        configure(
            SimpleNamespace(
                conf=conf, sparkContext=SimpleNamespace(defaultParallelism=4000)
            )
        )
        return user_conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        )

    assert get_initial_partitions({}) == "16000"
    assert get_initial_partitions({"spark.sql.shuffle.partitions": "50000"}) is None
