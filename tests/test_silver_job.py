"""Tests that silver loads bronze runs incrementally, without reprocessing unchanged runs."""

from datetime import date

import pytest

from cartlake import tables
from cartlake.entities import GEOLOCATION, ORDERS, SELLERS, SILVER_ENTITIES
from cartlake.jobs.silver import load_silver, rebuild_silver
from cartlake.marketplace import Marketplace
from cartlake.queries import expected
from cartlake.queries.common import output_lake
from cartlake.queries.silver import silver_load
from tests.support import (
    assert_same_rows,
    connect,
    list_data_files,
    make_bronze_row,
    stop_at_publication,
    write_bronze,
)


@pytest.fixture
def history_dir(tmp_path):
    return tmp_path / "history"


@pytest.fixture
def lake(spark, tmp_path, history_dir):
    return output_lake(spark, str(history_dir), str(tmp_path / "lake"))


@pytest.fixture
def deliver(history_dir):
    """Return a function that appends rows to an entity's bronze table."""

    def append_rows(entity, *rows):
        table_dir = history_dir / f"{entity.bronze_table}.parquet"
        write_bronze(
            table_dir / f"part-{len(list_data_files(table_dir))}.parquet", entity, rows
        )

    return append_rows


def order(run_date, order_id, status, ingested_at=None):
    return make_bronze_row(
        run_date, ingested_at, order_id=order_id, order_status=status
    )


def read_order_statuses(lake):
    return dict(lake.silver(ORDERS).read().select("order_id", "order_status").collect())


def test_incremental_loads_match_reference_sql(spark, odd_dir, tmp_path):
    lake = output_lake(spark, odd_dir, str(tmp_path))
    load_silver(lake, runs_before=date(2018, 1, 1))
    load_silver(lake)
    for entity in SILVER_ENTITIES:
        expected_rows = (
            connect(odd_dir)
            .sql(expected.load_statements()[f"silver_{entity.name}"])
            .fetchall()
        )
        assert_same_rows(Marketplace(lake).silver(entity), expected_rows)

    paths_before = set(tmp_path.rglob("*"))
    assert not any(load_silver(lake).merged_runs.values())
    assert set(tmp_path.rglob("*")) == paths_before


def test_merges_only_runs_with_new_data(lake, deliver):
    deliver(
        ORDERS,
        order("2018-01-01", "o1", "created"),
        order("2018-02-01", "o1", "shipped"),
    )
    assert load_silver(lake).merged_runs == {ORDERS: ["2018-01-01", "2018-02-01"]}

    reingested_rows = [
        order("2018-01-01", order_id, "created", "2018-09-09 09:00")
        for order_id in ("o1", "o2")
    ]
    deliver(ORDERS, *reingested_rows, order("2018-03-01", "o3", "approved"))
    assert load_silver(lake).merged_runs == {ORDERS: ["2018-01-01", "2018-03-01"]}
    assert read_order_statuses(lake) == {
        "o1": "shipped",
        "o2": "created",
        "o3": "approved",
    }


def test_entities_without_bronze_data_are_skipped_and_reported(lake, deliver):
    assert load_silver(lake).skipped == list(SILVER_ENTITIES)
    deliver(SELLERS, make_bronze_row(seller_id="s1"))
    assert set(load_silver(lake).skipped) == set(SILVER_ENTITIES) - {SELLERS}
    assert [entity for entity in SILVER_ENTITIES if lake.silver(entity).exists()] == [
        SELLERS
    ]


def test_load_without_bronze_tables_reports_zero_counts(spark, history_dir):
    assert_same_rows(
        silver_load(spark, str(history_dir)),
        [(entity.name, 0, 0, 0, 0, 0) for entity in SILVER_ENTITIES],
    )


def test_run_with_existing_zip_prefixes_writes_no_data_and_is_not_reprocessed(
    lake, deliver
):
    for run_date in ("2018-01-01", "2018-02-01"):
        files_before = list_data_files(lake.root)
        deliver(
            GEOLOCATION,
            make_bronze_row(
                run_date, geolocation_zip_code_prefix="01037", geolocation_lat=run_date
            ),
        )
        assert load_silver(lake).merged_runs == {GEOLOCATION: [run_date]}
    assert (list_data_files(lake.root), load_silver(lake).merged_runs) == (
        files_before,
        {GEOLOCATION: []},
    )


def test_zip_prefix_coordinates_are_updated_only_by_earlier_run(lake, deliver):
    for run_date, lat, expected_lat in [
        ("2018-02-01", "2", "2"),
        ("2018-03-01", "1", "2"),
        ("2018-01-01", "3", "3"),
    ]:
        deliver(
            GEOLOCATION,
            make_bronze_row(
                run_date, geolocation_zip_code_prefix="01037", geolocation_lat=lat
            ),
        )
        load_silver(lake)
        assert_same_rows(
            lake.silver(GEOLOCATION).read().select("lat"), [(expected_lat,)]
        )


@pytest.mark.parametrize("arrival", [("created", "shipped"), ("shipped", "created")])
def test_deduplication_tie_break_is_independent_of_arrival_order(
    lake, deliver, arrival
):
    for status in arrival:
        deliver(ORDERS, order("2018-01-01", "o1", status))
        load_silver(lake)
    assert read_order_statuses(lake) == {"o1": "shipped"}


@pytest.mark.parametrize("table_name", ["quarantine", "orders"])
def test_retry_after_interruption_quarantines_rejected_rows_exactly_once(
    lake, deliver, table_name
):
    deliver(
        ORDERS,
        order("2018-01-01", "o1", "created"),
        *[order("2018-01-01", None, "created")] * 2,
    )
    with stop_at_publication(table_name):
        load_silver(lake)
    load_silver(lake)
    assert (
        read_order_statuses(lake),
        lake.table(tables.QUARANTINE).read().count(),
    ) == ({"o1": "created"}, 2)


def test_rebuild_reprocesses_merged_runs(lake, deliver):
    deliver(ORDERS, order("2018-01-01", "o1", "created"))
    load_silver(lake)
    lake.silver(ORDERS).replace(
        lake.silver(ORDERS).read().replace("created", "from an old rule")
    )
    rebuild_silver(lake)
    assert read_order_statuses(lake) == {"o1": "created"}
