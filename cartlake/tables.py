"""Keys and storage layout of every lakehouse table downstream of bronze."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from cartlake.entities import (
    AUDIT_COLUMNS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PASSTHROUGH_ENTITIES,
)

# Silver column that holds the number of the table version in which the row was merged.
MERGED_IN = "_merged_in"
# Reserved for table storage and merges, so source columns must not use these names.
STORAGE_COLUMNS = ("write", "key_bucket", MERGED_IN, "_position", "_replaced", "_wins")


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    # Columns used for lookups, which compaction therefore sorts by.
    cluster_by: tuple[str, ...] = ()
    # Minimum number of key hash buckets per partition; 0 disables bucketing.
    min_buckets: int = 0
    # Columns that only merges need, hidden when the table is read by name.
    hidden: tuple[str, ...] = ()


MANIFEST = TableSpec("_meta", "bronze_manifest", cluster_by=("run_date",))
QUARANTINE = TableSpec("_meta", "quarantine", cluster_by=("source_file",))
STREAM_QUARANTINE = {
    entity: TableSpec(
        "_meta", f"stream_quarantine_{entity.name}", cluster_by=("source_file",)
    )
    for entity in ENTITIES
}

# Silver rows are partitioned by the run that delivered them. A new run mostly updates rows from
# recent runs, so its merge does not rewrite older partitions.
SILVER = {
    entity: TableSpec(
        "silver",
        entity.name,
        entity.keys,
        "run_date",
        min_buckets=1,
        hidden=(
            (MERGED_IN,)
            if entity in PASSTHROUGH_ENTITIES
            else (MERGED_IN, *AUDIT_COLUMNS)
        ),
    )
    for entity in ENTITIES
}

DIM_DATE = TableSpec("gold", "dim_date", ("date_key",))
DIM_PRODUCT = TableSpec("gold", "dim_product", ("product_key",), min_buckets=8)
DIM_CUSTOMER = TableSpec("gold", "dim_customer", ("customer_key",), min_buckets=32)
DIM_SELLER = TableSpec("gold", "dim_seller", ("seller_key",), min_buckets=8)
FACT_SALES = TableSpec(
    "gold", "fact_sales", ORDER_ITEMS.keys, "date_key", ("product_key", "customer_key")
)
FACT_LOGISTICS = TableSpec(
    "gold", "fact_logistics", ORDERS.keys, "date_key", ("customer_key",)
)
STAR_SCHEMA = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_SELLER,
    FACT_SALES,
    FACT_LOGISTICS,
)

ORDER_SUMMARY = TableSpec("gold", "order_summary", ORDERS.keys, "purchase_date")
HOURLY_ORDERS = TableSpec("gold", "hourly_orders", ("window_start",))
OVERDUE_ALERTS = TableSpec("gold", "overdue_alerts", ORDERS.keys, "first_alert_run")

ALL = (
    MANIFEST,
    QUARANTINE,
    *STREAM_QUARANTINE.values(),
    *SILVER.values(),
    *STAR_SCHEMA,
    ORDER_SUMMARY,
    HOURLY_ORDERS,
    OVERDUE_ALERTS,
)


def as_of_spec(table: TableSpec, run_date: date) -> TableSpec:
    """Return the spec of the separate table that holds a snapshot of `table` as of `run_date`."""
    return replace(table, name=f"{table.name}_as_of_{run_date:%Y%m%d}")
