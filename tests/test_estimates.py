"""Tests for queries with approximate or free-form columns: exact values match SQL and estimates stay within bounds."""

import json
from collections import Counter

import pytest

from cartlake.entities import ENTITIES, ORDER_ITEMS, SILVER_ENTITIES
from cartlake.functions import sketches
from cartlake.queries import analytics, quality
from tests.support import (
    assert_same_rows,
    make_bronze_row,
    read_table,
    select,
    settings,
    write_extract,
)


@pytest.fixture(autouse=True)
def many_sketches_to_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def approx_count(count):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_distinct_buyers(spark, any_dir):
    exact_sql = """
        SELECT purchase_month, customer_state, count(*), count(DISTINCT customer_unique_id) FROM buyer_orders
        WHERE customer_state IS NOT NULL GROUP BY CUBE (purchase_month, customer_state)
    """
    actual = {
        row[:3]: row.approx_buyers
        for row in analytics.approx_distinct_buyers(spark, any_dir).collect()
    }
    assert actual == {
        row[:3]: approx_count(row[3]) for row in select(any_dir, exact_sql)
    }


def test_lead_time_percentiles(spark, any_dir):
    lead_times_sql = """
        SELECT customer_state, list_sort(list(epoch(delivered_ts - purchase_ts) / 3600))
        FROM newest_orders JOIN newest_customers USING (customer_id)
        WHERE order_status = 'delivered' AND delivered_ts >= purchase_ts GROUP BY ALL
    """
    hours_by_state = dict(select(any_dir, lead_times_sql))
    for state, count, *estimates in analytics.approx_lead_time_percentiles(
        spark, any_dir
    ).collect():
        hours = hours_by_state.pop(state)
        assert count == len(hours)
        for percentile, estimate in zip((50, 90, 99), estimates, strict=True):
            min_rank = max((percentile - 1) * count // 100, 1)
            max_rank = -(-(percentile + 1) * count // 100)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
    assert not hours_by_state


def assert_best_sellers_found(spark, data_dir):
    items = select(data_dir, "SELECT product_id, seller_id FROM newest_items")
    counts = Counter(
        key
        for item in items
        for key in zip(("product_id", "seller_id"), item)
        if key[1] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in analytics.approx_best_sellers(spark, data_dir).collect()
    }

    def get_frequent_keys(min_share):
        return {key for key, count in counts.items() if count >= min_share * len(items)}

    assert get_frequent_keys(0.005) <= set(actual) <= get_frequent_keys(0.004)
    assert actual == {
        key: (pytest.approx(counts[key], abs=0.001 * len(items)), len(items))
        for key in actual
    }


def test_best_sellers(spark, any_dir):
    assert_best_sellers_found(spark, any_dir)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    products = [
        "just in" if n % 200 == 0 else "just out" if n % 260 == 1 else f"p{n}"
        for n in range(60_000)
    ]
    items = [
        make_bronze_row(order_id=f"o{n}", order_item_id="1", product_id=product)
        for n, product in enumerate(products)
    ]
    assert_best_sellers_found(spark, write_extract(tmp_path, {ORDER_ITEMS: items}))


def test_column_profile(spark, any_dir):
    expected = {}
    for entity in ENTITIES:
        rows = read_table(any_dir, entity.bronze_table)
        for column in entity.columns:
            values = [row[column] for row in rows if row[column] is not None]
            stats = (
                len(rows),
                len(rows) - len(values),
                values.count(""),
                max(map(len, values), default=None),
            )
            expected[entity.bronze_table, column, *stats] = approx_count(
                len(set(values))
            )
    assert {
        row[:-1]: row[-1]
        for row in quality.bronze_column_profile(spark, any_dir).collect()
    } == expected


def test_quarantine_preserves_raw_records_and_is_idempotent(spark, any_dir, lake):
    expected = [
        (
            entity.name,
            row["source_file"],
            row["run_date"],
            row["ingested_at"],
            null_keys,
            *map(row.get, entity.columns),
        )
        for entity in SILVER_ENTITIES
        for row in read_table(any_dir, entity.bronze_table)
        if (null_keys := ",".join(key for key in entity.keys if row[key] is None))
    ]
    for _ in range(2):
        quarantined_rows = quality.null_key_quarantine(
            spark, any_dir, lake.root
        ).collect()
        assert_same_rows(
            [
                (*row[:-1], *json.loads(row.raw_record).values())
                for row in quarantined_rows
            ],
            expected,
        )
