"""Streaming upserts of out-of-order bronze rows into the silver tables and the sales fact.

Arbitrarily late data is accepted, so a watermark could not bound a state store. The silver tables serve as
the state instead: they hold the latest version of each key and retain items until their order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake import tables
from cartlake.entities import ORDER_ITEMS, ORDERS, Entity
from cartlake.jobs.gold import upsert_sales
from cartlake.jobs.silver import merge_entity
from cartlake.operators.merge import append_new
from cartlake.plans import silver
from cartlake.session import run_concurrently
from cartlake.sources.lakehouse import Lakehouse
from cartlake.streaming import runner


def start_silver(
    lake: Lakehouse, entity: Entity, bronze_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of the entity's versions into its silver table, and quarantine rows without a key."""
    name = f"silver_{entity.name}"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        _merge_into_silver(lake, entity, batch_df, f"{name}/{batch_id}")

    return runner.start(lake, name, bronze_df, merge_batch, every)


def start_sales(
    lake: Lakehouse,
    bronze_orders: DataFrame,
    bronze_items: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain silver orders, silver items and the sales fact. A new order version updates all its items."""
    name = tables.FACT_SALES.name

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_entity_rows(entity: Entity) -> None:
            _merge_into_silver(
                lake,
                entity,
                batch_df.filter(F.col("entity") == entity.name),
                f"{name}/{batch_id}",
            )

        run_concurrently(lake.spark, merge_entity_rows, [ORDERS, ORDER_ITEMS])
        # Take the affected orders from the batch, because the merges report no changes on replay.
        upsert_sales(lake, [batch_df])

    orders_and_items = bronze_orders.withColumn(
        "entity", F.lit(ORDERS.name)
    ).unionByName(
        bronze_items.withColumn("entity", F.lit(ORDER_ITEMS.name)),
        allowMissingColumns=True,
    )
    return runner.start(lake, name, orders_and_items, merge_batch, every)


def _merge_into_silver(
    lake: Lakehouse, entity: Entity, bronze_df: DataFrame, batch_name: str
) -> None:
    # A file's rows may span several batches, so only the batch name distinguishes a replay from a duplicate row.
    rejected_df = silver.rejected_rows(entity, bronze_df).withColumn(
        "batch", F.lit(batch_name)
    )
    append_new(
        lake.table(tables.STREAM_QUARANTINE[entity]), rejected_df, identity=["batch"]
    )
    merge_entity(lake, entity, bronze_df)
