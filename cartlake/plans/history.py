"""Reconstruct from bronze the change history that upserts overwrite, and audit individual merges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.entities import (
    AUDIT_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    SILVER_ENTITIES,
    Entity,
)
from cartlake.functions import dates, money
from cartlake.functions.rules import case_when
from cartlake.operators.dedup import first_per_key, has_key
from cartlake.operators.joins import union_all
from cartlake.operators.merge import INSERTED, UNCHANGED, UPDATED, detect_changes
from cartlake.plans import silver
from cartlake.sources import frames


def _versions_by_run(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the latest version per key and run, so a window partitioned by key has at most one row per run."""
    return first_per_key(
        silver.build_versions(entity, bronze),
        [*entity.keys, "run_date"],
        [F.desc("ingested_at")],
    )


def replay_counts(bronze_orders: DataFrame) -> DataFrame:
    """Compute each run's merge metrics for the orders table, assuming runs are merged in order.

    The target row for each merge is always the order's previous version, so one pass over bronze
    yields the counts for all merges without executing them sequentially.
    """
    versions = _versions_by_run(ORDERS, bronze_orders)
    values = F.struct(
        *(column for column in versions.columns if column not in AUDIT_COLUMNS)
    )
    previous_values = F.lag(values).over(
        Window.partitionBy("order_id").orderBy("run_date")
    )
    change = case_when(
        {INSERTED: previous_values.isNull(), UPDATED: values != previous_values},
        UNCHANGED,
    )
    change_types = (INSERTED, UPDATED, UNCHANGED)
    merge_counts = (
        versions.select("run_date", change.alias("change"))
        .groupBy("run_date")
        .agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )
    bronze_counts = bronze_orders.groupBy("run_date").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~has_key(ORDERS.keys)).alias("rejected_rows"),
    )
    run_counts = bronze_counts.join(merge_counts, "run_date", "left").fillna(
        0, list(change_types)
    )
    # The unpartitioned window is safe: it has one row per run, regardless of order volume.
    return run_counts.withColumn(
        "table_rows", F.sum(INSERTED).over(Window.orderBy("run_date"))
    )


def status_history(bronze_orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of consecutive runs in which an order kept its status."""
    order_window = Window.partitionBy("order_id").orderBy("run_date")
    status = F.col("order_status")
    is_period_start = (F.row_number().over(order_window) == 1) | ~status.eqNullSafe(
        F.lag(status).over(order_window)
    )
    period_starts = (
        _versions_by_run(ORDERS, bronze_orders)
        .withColumn("starts_spell", is_period_start)
        .filter("starts_spell")
    )
    periods = period_starts.select(
        "order_id",
        F.row_number().over(order_window).alias("spell_no"),
        status,
        F.col("run_date").alias("from_run"),
        F.lead("run_date").over(order_window).alias("to_run"),
    )
    return periods.withColumn("is_current", F.col("to_run").isNull())


def revenue_restatements(
    bronze_items: DataFrame, bronze_orders: DataFrame
) -> DataFrame:
    """List the runs that changed each purchase month's revenue, with the delta and the resulting total.

    Uses deltas to avoid rebuilding the fact table for every run: when a run includes an order or its
    items, the order's old value is subtracted from its old month and its new value is added to its new month.
    """
    total = F.zeroifnull(money.to_decimal(F.col("price") + F.col("freight_value")))
    previous_total = F.lag(total).over(
        Window.partitionBy(*ORDER_ITEMS.keys).orderBy("run_date")
    )
    item_deltas = _versions_by_run(ORDER_ITEMS, bronze_items).withColumn(
        "step", total - F.zeroifnull(previous_total)
    )
    # Wrap the month in a struct to distinguish a version with a null month from a run with no version.
    month = F.when(
        dates.in_calendar("order_purchase_date"),
        F.trunc("order_purchase_date", "month"),
    )
    order_months = _versions_by_run(ORDERS, bronze_orders).withColumn(
        "placing", F.struct(month.alias("month"))
    )

    order_window = Window.partitionBy("order_id").orderBy("run_date")
    order_snapshots = (
        item_deltas.groupBy("order_id", "run_date")
        .agg(F.sum("step").alias("step"))
        .join(order_months, ["order_id", "run_date"], "full")
        .withColumn(
            "month", F.last("placing", ignorenulls=True).over(order_window)["month"]
        )
        .withColumn("value", F.sum("step").over(order_window))
        .withColumns(
            {
                "old_month": F.lag("month").over(order_window),
                "withdrawn": -F.lag("value").over(order_window),
            }
        )
    )
    entries = F.stack(F.lit(2), "month", "value", "old_month", "withdrawn").alias(
        "purchase_month", "amount"
    )
    ledger = order_snapshots.select("run_date", entries)
    changes = ledger.groupBy("purchase_month", "run_date").agg(
        F.sum("amount").alias("change")
    )
    revenue = F.sum("change").over(
        Window.partitionBy("purchase_month").orderBy("run_date")
    )
    return changes.filter(
        F.col("purchase_month").isNotNull() & (F.col("change") != 0)
    ).select(
        "purchase_month",
        "run_date",
        F.col("change").cast("double").alias("revenue_change"),
        revenue.cast("double").alias("revenue_after"),
    )


def load_counts(
    bronze: Mapping[Entity, DataFrame],
    rejected: DataFrame,
    before: Mapping[Entity, DataFrame],
    after: Mapping[Entity, DataFrame],
) -> DataFrame:
    """Count each silver entity's rows in bronze, in quarantine, and in silver before and after a merge."""
    layers = {"bronze_rows": bronze, "first_load_rows": before, "silver_rows": after}
    placeholder_rows = ({"entity": entity.name} for entity in SILVER_ENTITIES)
    tagged_dfs = [
        frames.from_rows(
            rejected.sparkSession, placeholder_rows, "entity string, figure string"
        ),
        rejected.select("entity", F.lit("rejected_rows").alias("figure")),
        *(
            df.select(F.lit(entity.name).alias("entity"), F.lit(metric).alias("figure"))
            for metric, layer in layers.items()
            for entity, df in layer.items()
        ),
    ]
    counts = (
        F.count_if(F.col("figure") == metric).alias(metric)
        for metric in (*layers, "rejected_rows")
    )
    inserted_count = (F.col("silver_rows") - F.col("first_load_rows")).alias(
        "inserted_rows"
    )
    return (
        union_all(tagged_dfs)
        .groupBy("entity")
        .agg(*counts)
        .select(
            "entity",
            "bronze_rows",
            "rejected_rows",
            "first_load_rows",
            inserted_count,
            "silver_rows",
        )
    )


def merged_runs(pending_runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report the pending runs per load and entity, with each run's row count in the post-load snapshot."""
    snapshot_keys = ["load_no", "entity"]
    run_counts = snapshots.groupBy(*snapshot_keys, "run_date").count()
    table_counts = run_counts.groupBy(*snapshot_keys).agg(F.sum("count").alias("size"))
    return (
        pending_runs.join(run_counts, [*snapshot_keys, "run_date"], "left")
        .join(table_counts, snapshot_keys, "left")
        .select(
            *snapshot_keys,
            "run_date",
            case_when({"new": F.col("merged_before") == 0}, "grown").alias("reason"),
            F.col("rows").alias("run_rows"),
            (F.col("rows") - F.col("merged_before")).alias("added_rows"),
            F.zeroifnull("count").alias("winning_keys"),
            F.zeroifnull("size").alias("table_rows"),
        )
    )


def changed_rows(table_name: str, keys: Sequence[str], changes: DataFrame) -> DataFrame:
    """List a merge's inserts and updates, with the changed columns per update. Amounts are compared to the cent."""

    def has_changed(name: str, dtype: str) -> Column:
        new, old = F.col(name), F.col(f"previous.{name}")
        if dtype == "double":
            new = money.round_to_cents(money.to_decimal(new))
            old = money.round_to_cents(money.to_decimal(old))
        return ~new.eqNullSafe(old)

    column_types = sorted(changes.select("previous.*").dtypes)
    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(name, dtype), name) for name, dtype in column_types)
    )
    return changes.select(
        F.lit(table_name).alias("table_name"),
        F.col(keys[0]).alias("row_key"),
        (F.col("order_item_id") if "order_item_id" in keys else F.lit(None))
        .cast("string")
        .alias("order_item_id"),
        "change_type",
        F.when(F.col("change_type") == UPDATED, changed_columns).alias(
            "changed_columns"
        ),
    ).filter("changed_columns IS DISTINCT FROM ''")


def order_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label every order in the silver table `after` a merge with its change type.

    An order is `unchanged` if the batch resent the existing values, and `kept` if it was not in the batch.
    """
    value_columns = [
        column
        for column in after.columns
        if column not in (*ORDERS.keys, *AUDIT_COLUMNS)
    ]
    cases = {
        INSERTED: F.col("change_type") == INSERTED,
        "kept": F.col("change_type") == UNCHANGED,
        UPDATED: F.struct(*value_columns)
        != F.struct(*(f"previous.{column}" for column in value_columns)),
    }
    return detect_changes(before, after, ORDERS.keys).select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "delivered_ts",
        F.col("previous.order_status").alias("previous_status"),
        case_when(cases, UNCHANGED).alias("change_type"),
    )


def partition_changes(
    before: DataFrame, after: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count rows before and after a merge, and changes by type, for each `date_key` partition of a fact table."""
    old_date = F.col("previous.date_key")
    is_update = F.col("change_type") == UPDATED
    is_moved = is_update & ~old_date.eqNullSafe(F.col("date_key"))
    events = union_all(
        [
            before.select("date_key", F.lit("rows_before").alias("event")),
            changes.select(
                "date_key",
                case_when({"moved_in": is_moved, UPDATED: is_update}, INSERTED).alias(
                    "event"
                ),
            ),
            changes.filter(is_moved).select(
                old_date, F.lit("moved_out").alias("event")
            ),
            after.select("date_key", F.lit("rows_after").alias("event")),
        ]
    )
    columns = ("rows_before", INSERTED, "moved_in", "moved_out", UPDATED, "rows_after")
    return events.groupBy("date_key").agg(
        *(F.count_if(F.col("event") == name).alias(name) for name in columns)
    )


def product_overwrites(changes: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Return products whose category or weight class changed in a dimension merge, with their latest run date."""
    reclassified = changes.filter(
        (F.col("change_type") == UPDATED)
        & (
            F.struct("previous.category", "previous.weight_class")
            != F.struct("category", "weight_class")
        )
    )
    latest_runs = bronze_products.groupBy(F.col("product_id").alias("product_key")).agg(
        F.max("run_date").alias("run_date")
    )
    return reclassified.join(latest_runs, "product_key").select(
        "product_key",
        F.col("previous.category").alias("old_category"),
        F.col("category").alias("new_category"),
        F.col("previous.weight_class").alias("old_weight_class"),
        F.col("weight_class").alias("new_weight_class"),
        "run_date",
    )
