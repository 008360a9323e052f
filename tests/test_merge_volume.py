"""Tests for the shuffle and storage volume of large merges, using small tables with lowered thresholds."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from cartlake.entities import ORDERS
from cartlake.marketplace import Marketplace
from cartlake.operators import joins, merge
from cartlake.operators.merge import merge_versions, upsert
from cartlake.sources.table import Table
from tests.support import assert_same_rows, list_data_files, settings

ROWS = 10_000
TEXT_BYTES = ROWS * 512


@pytest.fixture(autouse=True)
def like_large_tables(spark, monkeypatch):
    monkeypatch.setattr(merge, "UNSEARCHED_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), ["id"], "run")


def create_wide_df(spark, run, *bounds):
    """Create a DataFrame with a 512-character hex string for each id in the given range."""
    digests = (
        F.sha2(F.concat_ws("/", "id", F.lit(run), F.lit(part)), 512)
        for part in range(4)
    )
    return spark.range(*bounds, numPartitions=4).select(
        "id", F.lit(run).alias("run"), F.concat(*digests).alias("text")
    )


@contextmanager
def shuffling_less_than(spark, limit):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_attempts = (
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    )
    assert 0 < sum(attempt.shuffleWriteBytes() for attempt in stage_attempts) < limit


def test_initial_load_shuffles_only_rows_with_duplicate_keys(spark, table):
    updates_df = create_wide_df(spark, 2, 100)
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        merge_versions(
            table,
            create_wide_df(spark, 1, ROWS).union(updates_df).union(updates_df),
            [F.desc("run")],
        )
    assert_same_rows(
        table.read(), create_wide_df(spark, 1, 100, ROWS).union(updates_df)
    )


@pytest.mark.parametrize("versioned", [True, False], ids=["versions", "upsert"])
def test_merge_shuffles_only_rows_with_matching_keys(spark, table, versioned):
    table.replace(create_wide_df(spark, 1, ROWS))
    batch_df = create_wide_df(spark, 2, ROWS - 100, ROWS + ROWS // 2)
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        if versioned:
            merge_versions(table, batch_df, [F.desc("run")])
        else:
            upsert(table, batch_df, sparse=True)
    assert_same_rows(table.read(), create_wide_df(spark, 1, ROWS - 100).union(batch_df))


def test_key_lookup_above_broadcast_threshold_avoids_full_table_shuffle(spark, lake):
    orders_df = create_wide_df(spark, 1, ROWS).selectExpr(
        "string(id) AS order_id", "'2018-01-01' AS run_date", "text"
    )
    lake.silver(ORDERS).replace(orders_df)
    expected_df = orders_df.filter(F.col("order_id").endswith("07"))
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        assert_same_rows(
            Marketplace(lake).silver_with_lineage(
                ORDERS, expected_df.select("order_id")
            ),
            expected_df,
        )


def test_saturated_key_filter_does_not_affect_results(spark, table, monkeypatch):
    monkeypatch.setattr("cartlake.operators.key_filter.MAX_BLOCKS", 1)
    merge_versions(
        table,
        create_wide_df(spark, 1, 1000).union(create_wide_df(spark, 0, 100)),
        [F.desc("run")],
    )
    merge_versions(table, create_wide_df(spark, 2, 900, 1500), [F.desc("run")])
    changes_df = (
        upsert(table, create_wide_df(spark, 3, 1400, 2000), sparse=True)
        .groupBy("change_type", "previous.run")
        .count()
    )
    assert_same_rows(changes_df, [("updated", 2, 100), ("inserted", None, 500)])
    expected_df = (
        create_wide_df(spark, 1, 900)
        .union(create_wide_df(spark, 2, 900, 1400))
        .union(create_wide_df(spark, 3, 1400, 2000))
    )
    assert_same_rows(table.read(), expected_df)


def test_merge_writes_one_file_per_partition_for_unclustered_input(spark, table):
    merge_versions(
        table,
        create_wide_df(spark, 1, 1000).withColumn("run", F.col("id") % 50),
        [F.desc("run")],
    )
    assert (len(list_data_files(table.path)), table.read().count()) == (50, 1000)


def test_partition_rewrite_compacts_small_files(spark, table):
    table.publish(create_wide_df(spark, 1, 1000).repartition(20), None)
    upsert(
        table, create_wide_df(spark, 1, 1).withColumn("text", F.lit("new")), sparse=True
    )
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 1000)


def test_default_codec_compresses_hex_text_and_session_config_overrides_it(
    spark, table
):
    table.replace(create_wide_df(spark, 1, ROWS))
    assert (
        sum(file.stat().st_size for file in list_data_files(table.path))
        < 0.6 * TEXT_BYTES
    )
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        table.replace(create_wide_df(spark, 1, 10))
    assert all(file.endswith(".snappy.parquet") for file in table.read().inputFiles())
