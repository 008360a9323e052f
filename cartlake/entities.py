"""Source schemas and primary keys of the nine entities in the marketplace export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class ColumnType(Enum):
    """The type that a raw string column is cast to in silver."""

    TEXT = "text"
    TIME = "time"
    NUMBER = "number"
    WHOLE_NUMBER = "whole number"


# Row versions are ordered by run date first, because older runs can be backfilled or reloaded later.
VERSION_COLUMNS = ("run_date", "ingested_at")
AUDIT_COLUMNS = (*VERSION_COLUMNS, "source_file")


@dataclass(frozen=True, eq=False)
class Entity:
    """A source dataset and the bronze and silver tables loaded from its landing files."""

    name: str
    bronze_table: str
    keys: tuple[str, ...]
    columns: Mapping[str, ColumnType]
    # When a load has duplicate keys, keep the row with the smallest values in these columns.
    tie_breakers: tuple[str, ...] = ()

    @property
    def bronze_schema(self) -> str:
        source_ddl = ", ".join(f"{column} string" for column in self.columns)
        return (
            f"{source_ddl}, run_date string, ingested_at timestamp, source_file string"
        )


CUSTOMERS = Entity(
    name="customers",
    bronze_table="bronze_customers",
    keys=("customer_id",),
    columns={
        "customer_id": ColumnType.TEXT,
        "customer_unique_id": ColumnType.TEXT,
        "customer_zip_code_prefix": ColumnType.TEXT,
        "customer_city": ColumnType.TEXT,
        "customer_state": ColumnType.TEXT,
    },
)

ORDERS = Entity(
    name="orders",
    bronze_table="bronze_orders",
    keys=("order_id",),
    columns={
        "order_id": ColumnType.TEXT,
        "customer_id": ColumnType.TEXT,
        "order_status": ColumnType.TEXT,
        "order_purchase_timestamp": ColumnType.TIME,
        "order_approved_at": ColumnType.TIME,
        "order_delivered_carrier_date": ColumnType.TIME,
        "order_delivered_customer_date": ColumnType.TIME,
        "order_estimated_delivery_date": ColumnType.TIME,
    },
)

ORDER_ITEMS = Entity(
    name="order_items",
    bronze_table="bronze_order_items",
    keys=("order_id", "order_item_id"),
    columns={
        "order_id": ColumnType.TEXT,
        "order_item_id": ColumnType.TEXT,
        "product_id": ColumnType.TEXT,
        "seller_id": ColumnType.TEXT,
        "shipping_limit_date": ColumnType.TIME,
        "price": ColumnType.NUMBER,
        "freight_value": ColumnType.NUMBER,
    },
)

ORDER_PAYMENTS = Entity(
    name="order_payments",
    bronze_table="bronze_order_payments",
    keys=("order_id", "payment_sequential"),
    columns={
        "order_id": ColumnType.TEXT,
        "payment_sequential": ColumnType.TEXT,
        "payment_type": ColumnType.TEXT,
        "payment_installments": ColumnType.WHOLE_NUMBER,
        "payment_value": ColumnType.NUMBER,
    },
)

ORDER_REVIEWS = Entity(
    name="order_reviews",
    bronze_table="bronze_order_reviews",
    keys=("review_id",),
    columns={
        "review_id": ColumnType.TEXT,
        "order_id": ColumnType.TEXT,
        "review_score": ColumnType.WHOLE_NUMBER,
        "review_comment_title": ColumnType.TEXT,
        "review_comment_message": ColumnType.TEXT,
        "review_creation_date": ColumnType.TIME,
        "review_answer_timestamp": ColumnType.TIME,
    },
    tie_breakers=("order_id",),
)

PRODUCTS = Entity(
    name="products",
    bronze_table="bronze_products",
    keys=("product_id",),
    columns={
        "product_id": ColumnType.TEXT,
        "product_category_name": ColumnType.TEXT,
        # The "lenght" misspelling in these two columns comes from the source export.
        "product_name_lenght": ColumnType.WHOLE_NUMBER,
        "product_description_lenght": ColumnType.WHOLE_NUMBER,
        "product_photos_qty": ColumnType.WHOLE_NUMBER,
        "product_weight_g": ColumnType.WHOLE_NUMBER,
        "product_length_cm": ColumnType.WHOLE_NUMBER,
        "product_height_cm": ColumnType.WHOLE_NUMBER,
        "product_width_cm": ColumnType.WHOLE_NUMBER,
    },
)

SELLERS = Entity(
    name="sellers",
    bronze_table="bronze_sellers",
    keys=("seller_id",),
    columns={
        "seller_id": ColumnType.TEXT,
        "seller_zip_code_prefix": ColumnType.TEXT,
        "seller_city": ColumnType.TEXT,
        "seller_state": ColumnType.TEXT,
    },
)

GEOLOCATION = Entity(
    name="geolocation",
    bronze_table="bronze_geolocation",
    keys=("geolocation_zip_code_prefix",),
    columns={
        "geolocation_zip_code_prefix": ColumnType.TEXT,
        "geolocation_lat": ColumnType.TEXT,
        "geolocation_lng": ColumnType.TEXT,
        "geolocation_city": ColumnType.TEXT,
        "geolocation_state": ColumnType.TEXT,
    },
)

CATEGORY_TRANSLATION = Entity(
    name="product_category_name_translation",
    bronze_table="bronze_category_translation",
    keys=("product_category_name",),
    columns={
        "product_category_name": ColumnType.TEXT,
        "product_category_name_english": ColumnType.TEXT,
    },
)

SILVER_ENTITIES = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
)
ENTITIES = (*SILVER_ENTITIES, CATEGORY_TRANSLATION)
ENTITY_NAMES = [entity.name for entity in ENTITIES]
# Loaded into silver as is, including audit columns and any extra columns in the source files.
PASSTHROUGH_ENTITIES = (CUSTOMERS, SELLERS)
