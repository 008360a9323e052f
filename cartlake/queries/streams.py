"""Streaming jobs that process all available input and stop. Reuse `output_dir` to resume from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import ORDER_ITEMS, ORDERS
from cartlake.marketplace import Marketplace, open_source
from cartlake.queries.common import output_lake
from cartlake.streaming import landing, monitors, upserts


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream landing files into bronze, once per path, and return file and record counts per entity and run."""
    lake = output_lake(spark, output_dir=output_dir)
    landing.start_ingest(lake, open_source(spark, data_dir)).awaitTermination()
    grouped_by_run = lake.ingested().groupBy("entity", "run_date")
    return grouped_by_run.agg(
        F.count_distinct("source_file").alias("file_count"),
        F.count("*").alias("record_count"),
    )


def stream_orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of order versions, which may arrive out of order, and return the silver orders."""
    lake = output_lake(spark, output_dir=output_dir)
    upserts.start_silver(
        lake, ORDERS, open_source(spark, data_dir).bronze_stream(ORDERS)
    ).awaitTermination()
    return Marketplace(lake).orders


def stream_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the sales fact table from the order and item streams. Either side may arrive first."""
    lake = output_lake(spark, output_dir=output_dir)
    source = open_source(spark, data_dir)
    upserts.start_sales(
        lake, source.bronze_stream(ORDERS), source.bronze_stream(ORDER_ITEMS)
    ).awaitTermination()
    return Marketplace(lake).fact_sales


def stream_hourly_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct orders per purchase hour from the stream, ignoring redelivered duplicates."""
    lake = output_lake(spark, output_dir=output_dir)
    monitors.start_hourly_orders(
        lake, open_source(spark, data_dir).bronze_stream(ORDERS)
    ).awaitTermination()
    return lake.table(tables.HOURLY_ORDERS).read()


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per order still open past its estimated delivery date, and resolve it when the order closes."""
    lake = output_lake(spark, output_dir=output_dir)
    monitors.start_overdue_alerts(
        lake, open_source(spark, data_dir).bronze_stream(ORDERS)
    ).awaitTermination()
    return lake.table(tables.OVERDUE_ALERTS).read()
