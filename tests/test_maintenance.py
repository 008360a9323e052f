"""Tests that compaction changes file layout and vacuum removes files without changing table contents."""

import hashlib
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake.jobs.maintenance import RETENTION, vacuum, optimize
from cartlake.operators.merge import upsert
from cartlake.queries import gold
from cartlake.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    select,
    stop_at_publication,
)

ROWS = 16_000


def md5_hex(number):
    return hashlib.md5(str(number).encode()).hexdigest()


@pytest.fixture
def sales(spark, tmp_path):
    """Create a table with one date partition of many small files and unsorted keys."""
    df = spark.range(ROWS, numPartitions=20).select(
        "id",
        F.md5((F.col("id") % 997).cast("string")).alias("product"),
        F.md5(F.col("id").cast("string")).alias("customer"),
        F.lit("2017-11-24").alias("day"),
    )
    table = Table(spark, str(tmp_path / "sales"), ["id"], "day")
    table.publish(df, None)
    return table


def file_scan_fraction(table, column):
    """Return the average fraction of files a point lookup scans, based on Parquet min/max statistics."""
    footers = [
        pq.read_metadata(file.removeprefix("file://"))
        for file in table.read().inputFiles()
    ]
    file_stats = [
        footer.row_group(0).column(footer.schema.names.index(column)).statistics
        for footer in footers
    ]
    keys = [md5_hex(number) for number in range(200)]
    return (
        sum(stats.min <= key <= stats.max for key in keys for stats in file_stats)
        / len(keys)
        / len(file_stats)
    )


def test_z_order_enables_file_skipping_on_both_keys(sales):
    original_df = sales.read()
    assert file_scan_fraction(sales, "customer") > 0.9
    optimize(sales, ["product", "customer"], rows_per_file=ROWS // 64)
    assert file_scan_fraction(sales, "product") < 0.35
    assert file_scan_fraction(sales, "customer") < 0.35
    assert_same_rows(sales.read(), original_df)


def test_single_key_clustering_limits_lookups_to_one_file(sales):
    optimize(sales, ["customer"], rows_per_file=ROWS // 16)
    assert file_scan_fraction(sales, "customer") == pytest.approx(
        1 / len(sales.read().inputFiles())
    )


def test_optimize_compacts_small_files_atomically(sales):
    with stop_at_publication("sales"):
        optimize(sales, ["customer"])
    assert (sales.read().count(), len(sales.read().inputFiles())) == (ROWS, 20)
    optimize(sales, ["customer"])
    assert sales.read().count() == ROWS
    assert len(sales.read().inputFiles()) <= 8


def test_optimize_skips_partitions_outside_date_range(sales):
    sales.publish(
        sales.read().withColumn("day", F.lit("2017-11-25")),
        sales.current(),
        replacing=(),
    )
    files_before = set(sales.read().inputFiles())
    optimize(sales, ["customer"], first=date(2017, 11, 25))
    assert files_before & set(sales.read().inputFiles()) == {
        file for file in files_before if "day=2017-11-24" in file
    }
    assert sales.read().count() == 2 * ROWS


def group_by_file(rows):
    rows_by_file = defaultdict(list)
    for row in rows:
        rows_by_file[row.data_file].append(row)
    assert None not in rows_by_file
    assert all(
        len({row.date_key for row in file_rows}) == 1
        for file_rows in rows_by_file.values()
    )
    return rows_by_file.values()


def test_sales_fact_z_order_preserves_rows(spark, any_dir):
    rows = gold.fact_sales_zorder(spark, any_dir).collect()
    expected_sql = "SELECT order_id, order_item_id, product_key, customer_key, date_key, total_amount FROM sales_fact"
    assert_same_rows(
        (row[:-1] for group in group_by_file(rows) for row in group),
        select(any_dir, expected_sql),
    )


def test_logistics_fact_clustering_preserves_rows_with_disjoint_key_ranges(
    spark, any_dir
):
    rows = gold.fact_logistics_cluster(spark, any_dir).collect()
    expected_sql = "SELECT order_id, customer_id, order_purchase_date, lead_time_days FROM newest_orders"
    assert_same_rows((row[:-1] for row in rows), select(any_dir, expected_sql))

    ranges_by_date = defaultdict(list)
    for file_rows in group_by_file(rows):
        if customer_keys := [
            row.customer_key for row in file_rows if row.customer_key is not None
        ]:
            ranges_by_date[file_rows[0].date_key].append(
                (min(customer_keys), max(customer_keys))
            )
    assert all(
        left[1] <= right[0]
        for ranges in ranges_by_date.values()
        for left, right in pairwise(sorted(ranges))
    )


@pytest.fixture
def edited(spark, tmp_path):
    """Create a table with three versions. Partition a changes in each; partition b keeps its original file."""
    table = Table(spark, str(tmp_path / "edited"), ["id"], "day")
    for value in (1, 2, 3):
        upsert(
            table,
            create_df(
                spark, "id int, day string, value int", [(1, "a", value), (2, "b", 0)]
            ),
        )
    return table


def status_counts(report_df):
    return dict(report_df.groupBy("status").count().collect())


def test_vacuum_keeps_versions_within_retention_period(edited):
    assert status_counts(vacuum(edited)) == {"current": 2, "retained": 2}


def test_vacuum_removes_files_referenced_only_by_expired_versions(edited):
    version_3, version_2, _ = edited.history()
    report_df = vacuum(edited, now=version_2.published_at + RETENTION)

    assert status_counts(report_df) == {"current": 2, "retained": 1, "removed": 1}
    remaining = {
        Path(row.data_file.removeprefix("file:"))
        for row in report_df.filter("status != 'removed'").collect()
    }
    assert list_data_files(edited.path) == remaining
    assert_same_rows(edited.read(version_2), [(1, "a", 2), (2, "b", 0)])
    assert_same_rows(edited.read(version_3), [(1, "a", 3), (2, "b", 0)])


def test_vacuum_reports_but_does_not_delete_files_from_other_runs(spark, edited):
    files_before = list_data_files(edited.path)
    report_df = vacuum(Table(spark, edited.path, ["id"], "day"), retention=timedelta(0))
    assert (status_counts(report_df), list_data_files(edited.path)) == (
        {"current": 2, "expired": 2},
        files_before,
    )


def test_unpublished_files_expire_only_after_retention_period(spark, edited):
    with stop_at_publication("edited"):
        edited.append(create_df(spark, "id int, day string, value int", [(3, "c", 0)]))
    assert status_counts(vacuum(edited))["unpublished"] == 1
    assert (
        status_counts(vacuum(edited, now=datetime.now(UTC) + RETENTION))["expired"] == 1
    )
