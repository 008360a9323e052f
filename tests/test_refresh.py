"""End-to-end tests of the pipeline, from landing files to reports, SQL views and the CLI."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from cartlake import cli, tables
from cartlake.entities import ORDER_ITEMS, ORDERS, SILVER_ENTITIES
from cartlake.functions.dates import midnight
from cartlake.jobs.catalog import register_tables
from cartlake.jobs.gold import build_gold
from cartlake.jobs.refresh import refresh
from cartlake.jobs.silver import load_silver, rebuild_silver
from cartlake.marketplace import Marketplace
from cartlake.queries import catalogue, expected, gold
from cartlake.queries.common import REPORTING_CLOCK, output_lake
from tests.support import (
    assert_same_rows,
    connect,
    csv_records,
    list_data_files,
    files_to_ingest,
    write_landing_run,
    make_bronze_row,
    read_table,
    select,
    stop_at_publication,
    unreadable,
    write_extract,
)

ORDERS_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp,order_estimated_delivery_date\n"
ITEMS_HEADER = "order_id,order_item_id,price,freight_value\n"
AUGUST_FILES = {
    "orders": ORDERS_HEADER
    + "o1,c1,shipped,2018-07-07 10:00:00,2018-08-10\no2,c2,delivered,2018-07-09,2018-07-20\n",
    "order_items": ITEMS_HEADER
    + "o1,1,1000.00,10.00\no2,1,20.00,1.50\no3,1,5.00,0.25\n",
    "customers": "customer_id,customer_state\nc1,XL\nc2,VK\n",
    "order_payments": "order_id,payment_sequential\no1,1\n",
    "order_reviews": "review_id\nr1\n",
    "products": "product_id\np1\n",
    "sellers": "seller_id\ns1\n",
    "geolocation": "geolocation_zip_code_prefix\n01037\n",
}
SEPTEMBER_FILES = {
    "orders": ORDERS_HEADER
    + "o1,c1,delivered,2018-06-30,2018-08-10\no3,c1,created,2018-08-31,2999-01-01\n"
}
MONTHS_AFTER_SEPTEMBER = [
    (2018, 6, 1, 1, 1, 1010.0),
    (2018, 7, 1, 1, 1, 21.5),
    (2018, 8, 1, 1, 0, 5.25),
]


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Return a lakehouse with gold built twice: first from the earlier runs, then from all runs."""
    lake = output_lake(spark, odd_dir, str(tmp_path_factory.mktemp("built")))
    for runs_before in (date(2018, 7, 1), None):
        load_silver(lake, runs_before=runs_before)
        build_gold(lake, clock=REPORTING_CLOCK)
    return lake


def run_reference_sql(data_dir, query_name):
    return connect(data_dir).sql(expected.load_statements()[query_name]).fetchall()


def test_refresh_reports_include_existing_and_newly_ingested_rows(
    spark, any_dir, tmp_path
):
    bronze = {
        entity: read_table(any_dir, entity.bronze_table)
        for entity in (ORDERS, ORDER_ITEMS)
    }
    for file in files_to_ingest(any_dir):
        for entity, rows in bronze.items():
            if entity.name == file["entity"]:
                rows += [
                    make_bronze_row(file["run_date"], "2200-01-01", **record)
                    for record in csv_records(file, entity)
                ]
    monthly_sql = """
        SELECT year(date_key), month(date_key), count(*), count(DISTINCT order_id),
            count(DISTINCT order_id) FILTER (order_status = 'delivered'), sum(total)::DOUBLE
        FROM sold_items WHERE year(date_key) BETWEEN 2016 AND 2025 GROUP BY ALL
    """
    assert_same_rows(
        gold.lakehouse_refresh(spark, any_dir),
        select(write_extract(tmp_path, bronze), monthly_sql),
    )


def test_refresh_recovers_from_interruption_in_each_layer(lake):
    write_landing_run(lake.root, "2018-08-01", **AUGUST_FILES)
    refresh(lake, lake.landing())
    august_sales = lake.table(tables.FACT_SALES).read().collect()

    write_landing_run(lake.root, "2018-09-01", **SEPTEMBER_FILES)
    for table_name in ("bronze_manifest", "orders", "fact_sales"):
        with stop_at_publication(table_name):
            refresh(lake, lake.landing())
        assert_same_rows(lake.table(tables.FACT_SALES).read(), august_sales)

    assert_same_rows(
        refresh(lake, lake.landing()).reports["monthly_sales"], MONTHS_AFTER_SEPTEMBER
    )
    assert lake.bronze(ORDERS).count() == 4
    assert all(lake.silver(entity).exists() for entity in SILVER_ENTITIES)


def test_refresh_recomputes_only_changed_sales_until_silver_is_rebuilt(lake):
    sales_table = lake.table(tables.FACT_SALES)

    def refresh_and_get_statuses():
        refresh(lake, lake.landing())
        return dict(sales_table.read().select("order_id", "order_status").collect())

    write_landing_run(
        lake.root,
        "2018-08-01",
        orders=AUGUST_FILES["orders"],
        order_items=AUGUST_FILES["order_items"],
    )
    assert refresh_and_get_statuses() == {"o1": "shipped", "o2": "delivered"}
    sales_table.replace(
        sales_table.read().replace(["shipped", "delivered"], "not derived again")
    )

    write_landing_run(lake.root, "2018-09-01", **SEPTEMBER_FILES)
    assert refresh_and_get_statuses() == {
        "o1": "delivered",
        "o2": "not derived again",
        "o3": "created",
    }
    rebuild_silver(lake, [ORDERS])
    assert refresh_and_get_statuses() == {
        "o1": "delivered",
        "o2": "delivered",
        "o3": "created",
    }


def test_refresh_processes_only_new_data(lake):
    customers_csv = "customer_id,customer_zip_code_prefix\n" + "".join(
        f"c{n},{n:05}\n" for n in range(500)
    )
    write_landing_run(
        lake.root, "2018-08-01", **AUGUST_FILES | {"customers": customers_csv}
    )
    refresh(lake, lake.landing(), REPORTING_CLOCK)
    dim_customer = lake.table(tables.DIM_CUSTOMER)
    paths_before = set(Path(lake.root).rglob("*"))
    files_before = set(dim_customer.read().inputFiles())

    with unreadable(
        list_data_files(lake.root) - list_data_files(lake.table(tables.MANIFEST).path)
    ):
        refresh(lake, lake.landing(), REPORTING_CLOCK)
    assert set(Path(lake.root).rglob("*")) == paths_before

    geo_csv = "geolocation_zip_code_prefix,geolocation_lat\n00009,1.5\n"
    write_landing_run(
        lake.root,
        "2018-09-01",
        customers="customer_id,customer_state\nc7,XL\n",
        geolocation=geo_csv,
    )
    with unreadable(
        list_data_files(lake.bronze_path)
        | list_data_files(lake.table(tables.FACT_SALES).path)
    ):
        refresh(lake, lake.landing(), REPORTING_CLOCK)
    changed_df = dim_customer.read().filter(
        "coalesce(customer_state, customer_lat) IS NOT NULL"
    )
    assert_same_rows(changed_df.select("customer_key"), [("c7",), ("c9",)])
    assert (
        len(files_before - set(dim_customer.read().inputFiles()))
        <= 2
        < len(files_before) / 10
    )


def test_incremental_builds_match_full_build(spark, odd_dir, tmp_path):
    lake = output_lake(spark, odd_dir, str(tmp_path))
    specs = [*tables.STAR_SCHEMA[1:], tables.ORDER_SUMMARY]
    for runs_before, clock in [
        (date(2018, 1, 1), midnight(date(2019, 1, 1))),
        (None, REPORTING_CLOCK),
    ]:
        load_silver(lake, runs_before=runs_before)
        build_gold(lake, specs, clock, incremental=True)
    for spec in specs:
        assert_same_rows(
            lake.table(spec).read(),
            run_reference_sql(odd_dir, spec.name.replace("summary", "summary_mart")),
        )


@pytest.mark.parametrize(
    "name", ["report_delivery_sla", "sentiment_by_delivery_status"]
)
def test_queries_on_materialized_gold_use_requested_as_of_time(
    spark, built, odd_dir, name
):
    results = []
    for clock in (midnight(date(2016, 1, 1)), midnight(date(2030, 1, 1))):
        results.append(catalogue()[name](spark, odd_dir, clock).collect())
        assert_same_rows(catalogue()[name](spark, built.root, clock), results[-1])
    assert set(results[0]) != set(results[1])


def test_reports_respect_date_dimension_range(lake):
    write_landing_run(
        lake.root,
        "2026-04-01",
        **AUGUST_FILES | {"orders": f"{ORDERS_HEADER}o1,c1,created,2026-03-07,\n"},
    )
    assert refresh(lake, lake.landing()).reports["monthly_revenue"].isEmpty()
    reports = refresh(lake, lake.landing(), end=date(2026, 12, 31)).reports
    assert_same_rows(reports["monthly_revenue"], [(2026, 3, 1, "1,010.00", 1)])
    assert reports["premium_weekend"].first().day_name == "Saturday"


@pytest.mark.parametrize("spec", tables.STAR_SCHEMA[1:], ids=lambda spec: spec.name)
def test_gold_built_over_existing_tables_matches_reference_sql(built, odd_dir, spec):
    assert_same_rows(built.table(spec).read(), run_reference_sql(odd_dir, spec.name))


def test_rerunning_gold_build_replaces_only_date_dimension(built):
    versions = {spec: built.table(spec).current() for spec in tables.STAR_SCHEMA}
    build_gold(built, clock=REPORTING_CLOCK)
    assert [
        spec for spec in versions if built.table(spec).current() != versions[spec]
    ] == [tables.DIM_DATE]


@pytest.mark.parametrize(
    "name", [name for name in catalogue() if name.startswith("report_")]
)
def test_reports_require_only_materialized_gold(spark, built, odd_dir, name):
    assert_same_rows(
        catalogue()[name](spark, built.root),
        run_reference_sql(odd_dir, name),
        ordered=True,
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("report_delivery_sla", ">= 2017-01-01"),
        ("report_premium_weekend", "dayofweek(date_key"),
    ],
)
def test_reports_prune_date_partitions(spark, built, capsys, name, condition):
    catalogue()[name](spark, built.root).explain("formatted")
    assert any(
        "PartitionFilters" in line and condition in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_backfill_leaves_current_fact_table_unchanged(spark, built, odd_dir):
    version_before = built.table(tables.FACT_LOGISTICS).current()
    backfill_df = gold.fact_logistics_backfill(spark, odd_dir, built.root)
    assert_same_rows(backfill_df, run_reference_sql(odd_dir, "fact_logistics_backfill"))
    assert all(
        "/fact_logistics_as_of_20171201/" in file and "/date_key=" in file
        for file in backfill_df.inputFiles()
    )
    assert built.table(tables.FACT_LOGISTICS).current() == version_before


def test_open_order_status_uses_current_time_by_default(spark, tmp_path):
    year = datetime.now().year
    rows = [
        make_bronze_row(
            order_id=str(n), order_estimated_delivery_date=f"{year + n}-06-01"
        )
        for n in (-1, 1)
    ]
    logistics_df = Marketplace.open(
        spark, write_extract(tmp_path, {ORDERS: rows})
    ).fact_logistics
    statuses = dict(logistics_df.select("order_id", "delivery_status_detail").collect())
    assert statuses == {"-1": "Delayed In Transit", "1": "In Transit OnTime"}


def test_catalog_views_match_current_table_versions(spark, built):
    specs = [
        tables.QUARANTINE,
        tables.SILVER[ORDERS],
        tables.DIM_PRODUCT,
        tables.FACT_SALES,
    ]
    views = register_tables(built, "odd", [*specs, tables.HOURLY_ORDERS])
    assert views == [
        "odd_meta.quarantine",
        "odd_silver.orders",
        "odd_gold.dim_product",
        "odd_gold.fact_sales",
    ]
    for spec, view in zip(specs, views):
        assert_same_rows(spark.table(view), built.table(spec).read().drop(*spec.hidden))
    assert "run_date" not in spark.table("odd_silver.orders").columns
    with pytest.raises(ValueError, match="schema name"):
        register_tables(built, "odd name")


def test_cli_loads_and_queries_lakehouse(spark, tmp_path, capsys):
    root = str(tmp_path / "lake")
    output_path = str(tmp_path / "saved")
    revenue_sql = """
        SELECT format_number(sum(total_amount), 2)
        FROM shop_gold.fact_sales JOIN shop_gold.dim_date USING (date_key)
    """

    def run_cli(*args, exit_code=0):
        assert cli.main(args) == exit_code
        return capsys.readouterr().out

    run_cli("init", root)
    run_cli("ingest", root, "--run-date", "2018-08-01", exit_code=cli.EXIT_REJECTED)
    write_landing_run(root, "2018-08-01", **AUGUST_FILES)
    assert "1,031.50" in run_cli(
        "refresh", root, "--clock", "2018-08-01", "--register", "shop"
    )
    assert_same_rows(spark.sql(revenue_sql), [("1,031.50",)])

    write_landing_run(root, "2018-09-01", **SEPTEMBER_FILES)
    run_cli("stream", root, "landing_ingest")
    run_cli("stream", root, "fact_sales")
    assert_same_rows(spark.sql(revenue_sql), [("1,036.75",)])
    published_at = (
        output_lake(spark, output_dir=root)
        .table(tables.FACT_SALES)
        .current()
        .published_at
    )
    assert spark.catalog.getTable("shop_gold.fact_sales").description.endswith(
        published_at.isoformat()
    )

    run_cli("silver", root)
    run_cli("gold", root, "--table", "order_summary")
    assert "1025.0" in run_cli(
        "sql", root, "SELECT sum(goods_amount) FROM shop_gold.order_summary"
    )

    run_cli("optimize", root, "--table", "fact_sales")
    assert "expired" in run_cli("files", root, "fact_sales", "--retain-hours", "0")
    run_cli(
        "query",
        "open_order_backlog",
        root,
        "--as-of",
        "2018-09-01",
        "--save",
        output_path,
    )
    assert (
        spark.read.parquet(output_path)
        .filter("date_key = '2018-08-31'")
        .first()
        .open_orders
        == 3
    )


def test_cli_help_and_docs_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(catalogue()) <= set(capsys.readouterr().out.split())
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(catalogue())
