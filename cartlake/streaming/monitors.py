"""Streaming metrics and alerts computed from bronze orders.

Both streams keep their state in aggregations, so partial aggregation combines an order's rows within
a micro-batch before the shuffle. Neither uses a watermark, because late data must always be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake import tables
from cartlake.entities import ORDERS, VERSION_COLUMNS
from cartlake.functions import rules
from cartlake.functions.parsing import read_time
from cartlake.operators.lineage import checkpoint
from cartlake.operators.merge import upsert
from cartlake.plans import silver
from cartlake.sources.lakehouse import Lakehouse
from cartlake.streaming import runner


def start_hourly_orders(
    lake: Lakehouse, bronze_orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the distinct order count per purchase hour, counting redelivered rows once.

    The state store tracks the orders seen for each hour, and only new ones are added to the stored
    counts. The batch ID is committed with the counts, so replaying a batch is idempotent.
    """
    table = lake.table(tables.HOURLY_ORDERS)
    new_orders = (
        silver.build_versions(ORDERS, bronze_orders)
        # In a stream, this is the time the micro-batch was first planned, even on replay.
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(F.date_trunc("hour", "purchase_ts").alias("window_start"), "order_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter(F.col("is_new") & F.col("window_start").isNotNull())
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
    )
    window_cols = ["window_start", "window_end"]

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch updates the state store, so checkpoint it to evaluate it exactly once.
        counts = checkpoint(
            batch_df.groupBy(*window_cols).agg(F.count("*").alias("order_count"))
        )
        progress = {"batch": str(batch_id)}
        if batch_id == 0:
            table.replace(counts, progress)
        elif table.progress() != progress:
            totals = (
                counts.unionByName(table.read())
                .groupBy(*window_cols)
                .agg(F.sum("order_count").alias("order_count"))
            )
            table.replace(totals, progress)

    return runner.start(
        lake,
        tables.HOURLY_ORDERS.name,
        new_orders,
        update_counts,
        every,
        output_mode="update",
    )


def start_overdue_alerts(
    lake: Lakehouse, bronze_orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per order that was ever open past its estimated delivery, resolved once it closes.

    Each order's state is its latest status and the runs in which it was overdue. Neither depends on arrival order.
    """
    is_overdue = ~rules.is_closed(F.col("order_status")) & (
        F.col("estimated_ts") < read_time(F.col("run_date"))
    )
    alerts = (
        silver.build_versions(ORDERS, bronze_orders)
        .groupBy("order_id")
        .agg(
            F.collect_set(F.when(is_overdue, F.col("run_date"))).alias("runs"),
            F.max(F.struct(*VERSION_COLUMNS, "order_status"))["order_status"].alias(
                "current_status"
            ),
        )
        .filter(F.size("runs") > 0)
        .select(
            "order_id",
            F.array_min("runs").alias("first_alert_run"),
            F.size("runs").cast("long").alias("overdue_runs"),
            "current_status",
            rules.is_closed(F.col("current_status")).alias("is_resolved"),
        )
    )

    def upsert_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(lake.table(tables.OVERDUE_ALERTS), checkpoint(batch_df), sparse=True)

    return runner.start(
        lake,
        tables.OVERDUE_ALERTS.name,
        alerts,
        upsert_alerts,
        every,
        output_mode="update",
    )
