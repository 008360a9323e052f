"""Data quality audits that explain discrepancies between layers, or between tables in one layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake import entities
from cartlake.entities import VERSION_COLUMNS, Entity
from cartlake.functions import dates, money, rules
from cartlake.functions.parsing import read_number
from cartlake.operators.dedup import has_key
from cartlake.operators.joins import lookup_join, union_all

# Each entity's foreign key columns, mapped to the entities they reference.
FOREIGN_KEYS = {
    entities.ORDERS: {"customer_id": entities.CUSTOMERS},
    entities.ORDER_ITEMS: {
        "order_id": entities.ORDERS,
        "product_id": entities.PRODUCTS,
        "seller_id": entities.SELLERS,
    },
    entities.ORDER_PAYMENTS: {"order_id": entities.ORDERS},
    entities.ORDER_REVIEWS: {"order_id": entities.ORDERS},
    entities.CUSTOMERS: {"customer_zip_code_prefix": entities.GEOLOCATION},
    entities.SELLERS: {"seller_zip_code_prefix": entities.GEOLOCATION},
}

# Each entity's categorical column, used in business rules and report groupings.
LABEL_COLUMNS = {
    entities.ORDERS: "order_status",
    entities.ORDER_PAYMENTS: "payment_type",
    entities.PRODUCTS: "product_category_name",
    entities.CUSTOMERS: "customer_state",
    entities.SELLERS: "seller_state",
}


def manifest_audit(
    manifest: DataFrame, bronze_tables: Iterable[DataFrame]
) -> DataFrame:
    """Compare each file's load count in bronze with the number of versions logged in the manifest."""
    loaded = (
        union_all(rows.select("source_file", "ingested_at") for rows in bronze_tables)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct("ingested_at").alias("loads"),
        )
    )
    logged = manifest.groupBy("source_file").agg(
        F.count_distinct("file_size", "file_mod_time").alias("logged_versions")
    )
    load_count = F.col("loads")
    version_count = F.col("logged_versions")
    cases = {
        "unlogged": version_count == 0,
        "no_rows": load_count == 0,
        "loaded_twice": load_count > version_count,
        "load_missing": load_count < version_count,
    }
    return (
        loaded.join(logged, "source_file", "full")
        .fillna(0)
        .withColumn("status", rules.case_when(cases, "ok"))
    )


def find_orphan_keys(
    read_silver: Callable[[Entity], DataFrame],
    read_bronze: Callable[[Entity], DataFrame],
) -> DataFrame:
    """Find silver foreign key values missing from the referenced bronze table, with their row counts."""
    relationships = [
        (entity, column, target)
        for entity in FOREIGN_KEYS
        for column, target in FOREIGN_KEYS[entity].items()
    ]
    targets = list(dict.fromkeys(target for *_, target in relationships))

    def build_key_struct(
        target: Entity, column: str, relationship_id: int | None = None
    ) -> Column:
        id_column = F.lit(relationship_id).cast("int").alias("link")
        return F.struct(
            F.lit(targets.index(target)).alias("target"),
            F.col(column).alias("missing_value"),
            id_column,
        )

    def select_foreign_keys(source: Entity) -> DataFrame:
        key_structs = (
            build_key_struct(target, column, i)
            for i, (entity, column, target) in enumerate(relationships)
            if entity is source
        )
        return read_silver(source).select(F.inline(F.array(*key_structs)))

    def select_referenced_keys(target: Entity) -> DataFrame:
        return read_bronze(target).select(
            F.inline(F.array(build_key_struct(target, target.keys[0])))
        )

    # Aggregating foreign and referenced keys together shuffles less than counting first and then joining.
    key_counts = (
        union_all(
            [
                *map(select_foreign_keys, FOREIGN_KEYS),
                *map(select_referenced_keys, targets),
            ]
        )
        .filter(F.col("missing_value").isNotNull())
        .groupBy("target", "missing_value")
        .agg(
            F.bool_or(F.col("link").isNull()).alias("is_key"),
            F.array(
                *(F.count_if(F.col("link") == i) for i in range(len(relationships)))
            ).alias("counts"),
        )
    )
    orphans = key_counts.filter(~F.col("is_key")).select(
        "missing_value", F.posexplode("counts").alias("link", "row_count")
    )
    return orphans.filter(F.col("row_count") > 0).select(
        F.get(F.lit([entity.name for entity, _, _ in relationships]), "link").alias(
            "entity"
        ),
        F.get(F.lit([column for _, column, _ in relationships]), "link").alias(
            "column_name"
        ),
        "missing_value",
        "row_count",
    )


def label_variants(read_silver: Callable[[Entity], DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or surrounding spaces, with counts for both."""
    labels = union_all(
        read_silver(entity)
        .select(F.lit(entity.name), F.lit(name), name)
        .toDF("entity", "column_name", "label")
        for entity, name in LABEL_COLUMNS.items()
    )
    variant_window = Window.partitionBy(
        "entity", "column_name", F.lower(F.trim("label"))
    ).orderBy(F.desc("row_count"), "label")
    return (
        labels.groupBy(*labels.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                f"usual_{name}": F.first(name).over(variant_window)
                for name in ("label", "row_count")
            }
        )
        .filter(F.col("label") != F.col("usual_label"))
    )


def timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and timestamp violation, with the source file of the order's latest version."""
    purchase, approved, shipped, delivered = map(
        F.col, ("purchase_ts", "approved_ts", "shipped_ts", "delivered_ts")
    )
    checks = {
        "no_purchase_time": purchase.isNull(),
        "purchase_outside_calendar": ~dates.in_calendar("order_purchase_date"),
        "approved_before_purchase": approved < purchase,
        "shipped_before_approved": shipped < approved,
        "delivered_before_shipped": delivered < shipped,
        "delivered_before_purchase": delivered < purchase,
        "delivered_without_time": (F.col("order_status") == rules.DELIVERED)
        & delivered.isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return orders.select(
        "order_id",
        F.explode(violations).alias("violation"),
        "order_status",
        "source_file",
    )


def revenue_reconciliation(bronze_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile bronze items with reported revenue, aggregating row counts and amounts by outcome."""
    keys = entities.ORDER_ITEMS.keys
    amount = money.to_decimal(
        read_number(F.col("price")) + read_number(F.col("freight_value"))
    )
    # The superseded amount is the key's total minus its latest amount, which avoids ranking rows per key.
    items = (
        bronze_items.withColumn("amount", amount)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            F.max_by("amount", F.struct(*VERSION_COLUMNS)).alias("kept"),
        )
    )
    order_lookup = orders.select(
        "order_id",
        rules.is_true(dates.in_calendar("order_purchase_date")).alias("on_calendar"),
    )
    num_rows, total, latest_amount, on_calendar = map(
        F.col, ("rows", "total", "kept", "on_calendar")
    )

    def build_outcome(name: Column, row_count: Column, value: Column) -> Column:
        return F.struct(
            name.alias("outcome"),
            row_count.cast("long").alias("row_count"),
            value.alias("amount"),
        )

    exclusion_reasons = {
        "no_order": on_calendar.isNull(),
        "off_calendar": ~on_calendar,
        "no_amount": latest_amount.isNull(),
    }
    superseded_amount = F.when(
        F.col("amounts") > latest_amount.isNotNull().cast("int"),
        total - F.zeroifnull(latest_amount),
    )
    outcomes = F.when(
        has_key(keys),
        F.array(
            build_outcome(
                rules.case_when(exclusion_reasons, "reported"), F.lit(1), latest_amount
            ),
            build_outcome(F.lit("superseded"), num_rows - 1, superseded_amount),
        ),
    ).otherwise(F.array(build_outcome(F.lit("null_key"), num_rows, total)))
    return (
        lookup_join(items, order_lookup, "order_id", "left")
        .select(F.inline(outcomes))
        .filter(F.col("row_count") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount").cast("double").alias("amount"),
        )
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare billed and paid amounts for every order with items or payments."""

    def aggregate_by_order(
        rows: DataFrame, amount: Column, count_name: str, total_name: str
    ) -> DataFrame:
        # If any amount is null, return a null total rather than an understated one.
        complete_total = F.when(F.count(amount) == F.count("*"), money.total(amount))
        return rows.groupBy("order_id").agg(
            F.count("*").alias(count_name), complete_total.alias(total_name)
        )

    billed = aggregate_by_order(
        items, F.col("price") + F.col("freight_value"), "item_count", "billed"
    )
    paid = aggregate_by_order(payments, F.col("payment_value"), "payment_count", "paid")
    difference = money.round_to_cents(F.col("paid") - F.col("billed"))
    cases = {
        "no_items": F.col("item_count").isNull(),
        "no_payments": F.col("payment_count").isNull(),
        "unknown": difference.isNull(),
        "overpaid": difference > 0,
        "underpaid": difference < 0,
    }
    return billed.join(paid, "order_id", "full").select(
        "order_id",
        F.zeroifnull("item_count").alias("item_count"),
        F.zeroifnull("payment_count").alias("payment_count"),
        F.col("billed").cast("double"),
        F.col("paid").cast("double"),
        difference.cast("double").alias("difference"),
        rules.case_when(cases, "settled").alias("status"),
    )
