"""Compare incremental refresh and catalog publishing results with point-in-time snapshots computed in SQL."""

from __future__ import annotations

from cartlake import tables
from cartlake.entities import ENTITIES, ORDER_ITEMS, ORDERS, SILVER_ENTITIES
from cartlake.operators import joins, merge
from cartlake.queries import expected, gold
from cartlake.tables import TableSpec
from tests.support import assert_same_rows, connect


def expected_snapshot(
    data_dir: str, spec: TableSpec, cutoff_date: str, as_of_date: str = "2018-07-01"
) -> tuple[list[str], list[dict]]:
    """Return a table's expected columns and rows after all runs before the cutoff date."""
    connection = connect(data_dir)
    for table in (entity.bronze_table for entity in ENTITIES):
        filtered_query = (
            f"FROM '{data_dir}/{table}.parquet' WHERE run_date < '{cutoff_date}'"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {table} AS {filtered_query}")
    if spec == tables.DIM_DATE:
        result = connection.sql(expected.load_statements()["dim_date_range"]).filter(
            "year BETWEEN 2016 AND 2025"
        )
    else:
        name = f"silver_{spec.name}" if spec.layer == "silver" else spec.name
        result = connection.sql(
            expected.load_statements()[name].replace(
                "TIMESTAMP '2018-07-01'", f"TIMESTAMP '{as_of_date}'"
            )
        )
    return result.columns, [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_a_refresh_lists_exactly_the_differences_between_two_full_builds(
    spark, any_dir
):
    expected_changes = []
    for spec in tables.STAR_SCHEMA[1:]:
        before, after = (
            {
                (row[spec.keys[0]], row.get("order_item_id")): row
                for row in expected_snapshot(any_dir, spec, *snapshot_dates)[1]
            }
            for snapshot_dates in [("2018-07-01", "2018-06-01"), ("9999", "2018-07-01")]
        )
        for key, row in after.items():
            if key not in before:
                expected_changes.append((spec.name, *key, "inserted", None))
            elif changed_columns := sorted(
                name for name in row if row[name] != before[key][name]
            ):
                expected_changes.append(
                    (spec.name, *key, "updated", ",".join(changed_columns))
                )
    assert_same_rows(gold.gold_incremental_refresh(spark, any_dir), expected_changes)


def test_published_tables_reflect_later_batch_and_streaming_loads(spark, any_dir):
    all_specs = [
        *(tables.SILVER[entity] for entity in SILVER_ENTITIES),
        *tables.STAR_SCHEMA,
    ]
    streaming_specs = [
        tables.SILVER[ORDERS],
        tables.SILVER[ORDER_ITEMS],
        tables.FACT_SALES,
    ]
    expected_rows = []
    stages = {
        1: (all_specs, "2018-01-01"),
        2: (all_specs, "2018-07-01"),
        3: (streaming_specs, "9999"),
    }
    for stage, (specs, cutoff_date) in stages.items():
        for spec in specs:
            columns, rows = expected_snapshot(any_dir, spec, cutoff_date)
            delivered_count = (
                sum(row["order_status"] == "delivered" for row in rows)
                if "order_status" in columns
                else None
            )
            expected_rows.append(
                (
                    stage,
                    spec.layer,
                    spec.name,
                    ",".join(sorted(columns)),
                    len(rows),
                    delivered_count,
                )
            )
    assert_same_rows(gold.catalog_publish(spark, any_dir), expected_rows)


def test_incremental_refresh_reports_same_changes_for_large_tables(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(merge, "UNSEARCHED_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    test_a_refresh_lists_exactly_the_differences_between_two_full_builds(spark, odd_dir)
