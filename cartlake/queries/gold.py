"""Queries that build, upsert, backfill and optimize the gold star schema tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SILVER_ENTITIES,
)
from cartlake.functions import money, rules
from cartlake.functions.dates import CALENDAR_END, CALENDAR_START, midnight
from cartlake.jobs import catalog
from cartlake.jobs.gold import build_gold, restate, upsert_sales
from cartlake.jobs.maintenance import optimize_tables
from cartlake.jobs.refresh import refresh
from cartlake.jobs.silver import load_silver
from cartlake.marketplace import Marketplace, open_source
from cartlake.operators.joins import union_all
from cartlake.operators.lineage import stage
from cartlake.operators.merge import upsert
from cartlake.plans import history
from cartlake.queries.common import CUTOFF, REPORTING_CLOCK, REPORTING_DATE, output_lake
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.table import Table
from cartlake.streaming.upserts import start_sales
from cartlake.tables import TableSpec

_STAR_INPUTS = (ORDERS, ORDER_ITEMS, PRODUCTS, CUSTOMERS, SELLERS, GEOLOCATION)
_EARLIER_CLOCK = midnight(date(2018, 6, 1))


def _build_table(
    lake: Lakehouse, spec: TableSpec, clock: datetime | None = None
) -> Table:
    build_gold(lake, [spec], clock)
    return lake.table(spec)


def _build_table_before(lake: Lakehouse, spec: TableSpec, cutoff: date) -> Table:
    """Rebuild and return the table using only the runs before `cutoff`."""
    lake.table(spec).replace(Marketplace(lake, runs_before=cutoff).derive(spec))
    return lake.table(spec)


def _optimize_fact(lake: Lakehouse, spec: TableSpec) -> DataFrame:
    table = lake.table(spec)
    if not table.exists():
        build_gold(lake, [spec], REPORTING_CLOCK)
    optimize_tables(lake, [spec])
    return table.read().withColumn("data_file", F.col("_metadata.file_path"))


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the product dimension."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.DIM_PRODUCT
    ).read()


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the customer dimension, with coordinates from the zip prefix."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.DIM_CUSTOMER
    ).read()


def dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the seller dimension, with coordinates from the zip prefix."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.DIM_SELLER
    ).read()


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the sales fact: one row per item, partitioned by purchase date."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.FACT_SALES
    ).read()


def fact_logistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = REPORTING_CLOCK,
) -> DataFrame:
    """Upsert and return the logistics fact: one row per order as of `clock`, or the current time if None."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.FACT_LOGISTICS, clock
    ).read()


def gold_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = REPORTING_CLOCK,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Load silver, build the full star schema from it, and return control totals for each table."""
    lake = output_lake(spark, data_dir, output_dir)
    load_silver(lake, _STAR_INPUTS)
    build_gold(lake, clock=clock, start=start, end=end)

    def compute_control_totals(spec: TableSpec) -> DataFrame:
        df = lake.table(spec).read()
        date_count = (
            F.count_distinct(spec.partition_by) if spec.partition_by else F.lit(None)
        )
        amount = (
            money.total("total_amount") if "total_amount" in df.columns else F.lit(None)
        )
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            date_count.cast("long").alias("date_count"),
            amount.cast("double").alias("total_amount"),
        )

    return union_all(map(compute_control_totals, tables.STAR_SCHEMA))


def lakehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = REPORTING_CLOCK,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Process pending landing files through bronze, silver and gold, and report monthly sales from gold."""
    lake = output_lake(spark, data_dir, output_dir)
    landing = open_source(spark, data_dir).landing()
    return refresh(lake, landing, clock, start=start, end=end).reports["monthly_sales"]


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = REPORTING_DATE,
    earlier_clock: datetime = _EARLIER_CLOCK,
    clock: datetime | None = REPORTING_CLOCK,
) -> DataFrame:
    """Build gold from the runs before `cutoff`, apply the remaining runs incrementally, and list all changed rows."""
    lake = output_lake(spark, data_dir)
    load_silver(lake, _STAR_INPUTS, runs_before=cutoff)
    initial = build_gold(lake, clock=earlier_clock)
    load_silver(lake, _STAR_INPUTS)
    changes = {spec: df.limit(0) for spec, df in initial.items()} | build_gold(
        lake, clock=clock, incremental=True
    )
    return union_all(
        history.changed_rows(spec.name, spec.keys, df) for spec, df in changes.items()
    )


def dim_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Write and return the date dimension for `start` to `end`, extended to full years for out-of-range purchases."""
    lake = output_lake(spark, data_dir, output_dir)
    purchase_date = F.col("order_purchase_date")
    min_date, max_date = (
        Marketplace(lake).orders.agg(F.min(purchase_date), F.max(purchase_date)).first()
    )
    start = date(min_date.year, 1, 1) if min_date and min_date < start else start
    end = date(max_date.year, 12, 31) if max_date and max_date > end else end
    build_gold(lake, [tables.DIM_DATE], start=start, end=end)
    return lake.table(tables.DIM_DATE).read()


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Register silver and gold views once, and profile them after the initial, incremental and streaming loads."""
    lake = output_lake(spark, data_dir, output_dir)
    prefix = prefix or f"scratch_{uuid.uuid4().hex[:12]}"
    specs = [
        *(tables.SILVER[entity] for entity in SILVER_ENTITIES),
        *tables.STAR_SCHEMA,
    ]

    def load_batch(runs_before: date) -> None:
        load_silver(lake, runs_before=runs_before)
        build_gold(lake, clock=REPORTING_CLOCK, incremental=True)

    load_batch(CUTOFF)
    catalog.register_tables(lake, prefix)
    initial_stats = _read_by_name(spark, prefix, 1, specs)
    load_batch(REPORTING_DATE)
    batch_stats = _read_by_name(spark, prefix, 2, specs)
    streams = (
        lake.bronze_stream(e).filter(F.col("run_date") >= str(REPORTING_DATE))
        for e in (ORDERS, ORDER_ITEMS)
    )
    start_sales(lake, *streams).awaitTermination()
    stream_stats = _read_by_name(
        spark,
        prefix,
        3,
        [tables.SILVER[ORDERS], tables.SILVER[ORDER_ITEMS], tables.FACT_SALES],
    )
    return union_all([initial_stats, batch_stats, stream_stats])


def _read_by_name(
    spark: SparkSession, prefix: str, stage_no: int, specs: Iterable[TableSpec]
) -> DataFrame:
    """Snapshot each table's current columns and row counts, as read through its catalog view."""

    def profile_view(spec: TableSpec) -> DataFrame:
        df = spark.table(catalog.view_name(prefix, spec))
        has_status = "order_status" in df.columns
        delivered_count = (
            F.count_if(F.col("order_status") == rules.DELIVERED)
            if has_status
            else F.lit(None)
        )
        return df.agg(
            F.lit(stage_no).alias("stage"),
            F.lit(spec.layer).alias("layer"),
            F.lit(spec.name).alias("table_name"),
            F.lit(",".join(sorted(df.columns))).alias("column_names"),
            F.count("*").alias("row_count"),
            delivered_count.cast("long").alias("delivered_rows"),
        )

    return stage(union_all(map(profile_view, specs)))


def order_summary_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return one wide row per order, with its items, payments, reviews and customer."""
    return _build_table(
        output_lake(spark, data_dir, output_dir), tables.ORDER_SUMMARY
    ).read()


def fact_logistics_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2017, 12, 1),
) -> DataFrame:
    """Write and return the logistics fact as of `run_date`, to restate or audit historical reports."""
    restated = restate(
        output_lake(spark, data_dir, output_dir), tables.FACT_LOGISTICS, run_date
    ).read()
    return restated.select(
        "order_id",
        "customer_key",
        "date_key",
        "lead_time_days",
        "delay_days",
        "delivery_status_detail",
    )


def fact_sales_partition_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = REPORTING_DATE
) -> DataFrame:
    """Upsert runs on or after `cutoff` into the sales fact, and count the changes per date partition."""
    lake = output_lake(spark, data_dir)
    table = _build_table_before(lake, tables.FACT_SALES, cutoff)
    before_upsert = table.read()
    new_rows = [
        lake.bronze(entity).filter(F.col("run_date") >= str(cutoff))
        for entity in (ORDERS, ORDER_ITEMS)
    ]
    changes = upsert_sales(lake, new_rows)
    return history.partition_changes(before_upsert, table.read(), changes)


def dim_product_overwrites(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """List the product dimension's categories and weight classes overwritten by runs on or after `cutoff`."""
    lake = output_lake(spark, data_dir)
    changes = upsert(
        _build_table_before(lake, tables.DIM_PRODUCT, cutoff),
        Marketplace(lake).derive(tables.DIM_PRODUCT),
    )
    return history.product_overwrites(changes, lake.bronze(PRODUCTS))


def fact_sales_zorder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Z-order the sales fact by product and customer, and return each sale with its data file path."""
    return _optimize_fact(
        output_lake(spark, data_dir, output_dir), tables.FACT_SALES
    ).select(
        "order_id",
        "order_item_id",
        "product_key",
        "customer_key",
        "date_key",
        "total_amount",
        "data_file",
    )


def fact_logistics_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the logistics fact, clustered by customer, and return each order with its data file path."""
    return _optimize_fact(
        output_lake(spark, data_dir, output_dir), tables.FACT_LOGISTICS
    ).select("order_id", "customer_key", "date_key", "lead_time_days", "data_file")
