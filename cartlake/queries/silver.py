"""Queries for the silver tables and the results of bronze-to-silver merges."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import entities, tables
from cartlake.entities import ORDERS, Entity
from cartlake.functions.dates import midnight
from cartlake.jobs.silver import load_silver, merge_entity
from cartlake.marketplace import Marketplace, open_source
from cartlake.operators.joins import union_all
from cartlake.plans import history
from cartlake.queries.common import CUTOFF, output_lake
from cartlake.sources import frames

# Ingestion cutoff dates for `silver_incremental_load`, which then runs a final load with no cutoff.
LOAD_DAYS = (date(2017, 8, 5), date(2017, 8, 11), date(2018, 6, 2))


def _load_silver_entity(
    entity: Entity, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    lake = output_lake(spark, data_dir, output_dir)
    load_silver(lake, [entity])
    return Marketplace(lake).silver(entity)


def silver_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the orders, with typed timestamps, lead time, delay and an on-time flag."""
    return _load_silver_entity(ORDERS, spark, data_dir, output_dir)


def silver_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the order items, with typed price, freight and shipping limit."""
    return _load_silver_entity(entities.ORDER_ITEMS, spark, data_dir, output_dir)


def silver_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the payments, with a typed value and an installment flag."""
    return _load_silver_entity(entities.ORDER_PAYMENTS, spark, data_dir, output_dir)


def silver_order_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the reviews, with a sentiment and a comment flag."""
    return _load_silver_entity(entities.ORDER_REVIEWS, spark, data_dir, output_dir)


def silver_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the products, with typed measurements, volume and weight class."""
    return _load_silver_entity(entities.PRODUCTS, spark, data_dir, output_dir)


def silver_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the latest record for each customer, with its audit columns."""
    return _load_silver_entity(entities.CUSTOMERS, spark, data_dir, output_dir)


def silver_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the latest record for each seller, with its audit columns."""
    return _load_silver_entity(entities.SELLERS, spark, data_dir, output_dir)


def silver_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and return the first coordinates received for each zip prefix."""
    return _load_silver_entity(entities.GEOLOCATION, spark, data_dir, output_dir)


def silver_load(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Load silver from the runs before `cutoff`, merge all runs into it, and count the rows per entity."""
    lake = output_lake(spark, data_dir)
    merged_runs = load_silver(lake, runs_before=cutoff).merged_runs
    initial_snapshots = {entity: lake.silver(entity).read() for entity in merged_runs}
    load_silver(lake)
    quarantine = lake.table(tables.QUARANTINE)
    return history.load_counts(
        bronze={entity: lake.bronze(entity) for entity in merged_runs},
        rejected=(
            quarantine.read()
            if quarantine.exists()
            else frames.empty(spark, "entity string")
        ),
        before=initial_snapshots,
        after={entity: lake.silver(entity).read() for entity in merged_runs},
    )


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental silver loads and report the new or appended-to bronze runs that each one read."""
    lake = output_lake(spark, data_dir)
    pending_runs = []
    snapshot_dfs = []
    for load_no, cutoff in enumerate([*map(midnight, LOAD_DAYS), None], 1):
        for entity, runs in load_silver(lake, ingested_before=cutoff).due_runs.items():
            load_key = {"load_no": load_no, "entity": entity.name}
            pending_runs += [load_key | asdict(run) for run in runs]
            snapshot_dfs.append(
                lake.silver(entity)
                .read()
                .select(*(F.lit(v).alias(k) for k, v in load_key.items()), "run_date")
            )
    runs_df = frames.from_rows(
        spark,
        pending_runs,
        "load_no int, entity string, run_date string, rows long, merged_before long",
    )
    return history.merged_runs(
        runs_df,
        union_all([runs_df.drop("rows", "merged_before").limit(0), *snapshot_dfs]),
    )


def silver_orders_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild silver orders from all runs, and count the inserted, updated and unchanged rows per run."""
    lake = output_lake(spark, data_dir, output_dir)
    load_silver(lake, [ORDERS])
    return history.replay_counts(lake.bronze(ORDERS))


def orders_upsert_changes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Load orders from the runs before `cutoff`, upsert the remaining runs, and return each order's change type."""
    lake = output_lake(spark, data_dir)
    bronze_df = lake.bronze(ORDERS)
    in_batch = F.col("run_date") >= str(cutoff)
    merge_entity(lake, ORDERS, bronze_df.filter(~in_batch))
    before_df = lake.silver(ORDERS).read()
    merge_entity(lake, ORDERS, bronze_df.filter(in_batch))
    return history.order_changes(
        before_df, lake.silver(ORDERS).read().drop(tables.MERGED_IN)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status intervals, reconstructed from the bronze runs."""
    return history.status_history(open_source(spark, data_dir).bronze(ORDERS))
