"""Bronze-to-silver transformations: type casting, derived columns and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import entities
from cartlake.entities import AUDIT_COLUMNS, VERSION_COLUMNS, Entity, ColumnType
from cartlake.functions import rules
from cartlake.functions.names import named
from cartlake.functions.parsing import parse_as, read_whole_number
from cartlake.operators.dedup import first_per_key, has_key

# Source columns that are renamed in silver.
SILVER_NAMES = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "shipped_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
    "shipping_limit_date": "shipping_limit_ts",
    "review_creation_date": "created_at",
    "review_answer_timestamp": "answered_at",
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
    "geolocation_lat": "lat",
    "geolocation_lng": "lng",
    "geolocation_city": "city",
    "geolocation_state": "state",
}

# Silver keeps installments as the raw string and parses it only to derive `is_installment`.
_STRING_COLUMNS = {"payment_installments"}


def build_versions(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return all bronze rows with non-null keys, cast to silver types, with derived and audit columns.

    Casting happens before deduplication so that numbers are shuffled instead of strings, and
    downstream filters cannot make Spark parse a value again.
    """
    typed_columns = (
        parse_as(
            F.col(name), ColumnType.TEXT if name in _STRING_COLUMNS else dtype
        ).alias(SILVER_NAMES.get(name, name))
        for name, dtype in entity.columns.items()
    )
    extra_columns = (
        _added_columns(entity, bronze)
        if entity in entities.PASSTHROUGH_ENTITIES
        else []
    )
    df = bronze.filter(has_key(entity.keys)).select(
        *typed_columns, *extra_columns, *AUDIT_COLUMNS
    )
    return (
        df.withColumns(_DERIVED_COLUMN_BUILDERS[entity]())
        if entity in _DERIVED_COLUMN_BUILDERS
        else df
    )


def precedence(entity: Entity, extra_tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Return the sort order for a key's versions: newest first, except for geolocation.

    Geolocation sorts oldest first to keep each zip prefix's coordinates stable. An export holds one
    version per key, so ties within a load are normally exact duplicates. The columns in
    `extra_tie_breakers` also break ties between conflicting files.
    """
    if entity is entities.GEOLOCATION:
        order = [
            F.asc_nulls_last(column)
            for column in (*VERSION_COLUMNS, "lat", "lng", "city", "state")
        ]
    else:
        order = [
            *map(F.desc, VERSION_COLUMNS),
            *map(F.asc_nulls_last, entity.tie_breakers),
        ]
    return [
        *order,
        *(
            named(name).desc()
            for name in extra_tie_breakers
            if name not in (*entity.keys, *VERSION_COLUMNS)
        ),
    ]


def deduplicate(
    entity: Entity, bronze: DataFrame, settle_ties: bool = False
) -> DataFrame:
    """Keep the entire first row per key, ordered by `precedence`. `settle_ties` forces Spark to read every column."""
    versions = build_versions(entity, bronze)
    return first_per_key(
        versions,
        entity.keys,
        precedence(entity, versions.columns if settle_ties else ()),
    )


def rejected_rows(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that cannot be merged because a key column is null, with raw values as JSON."""
    null_keys = (F.when(F.col(key).isNull(), key) for key in entity.keys)
    return bronze.filter(~has_key(entity.keys)).select(
        F.lit(entity.name).alias("entity"),
        "source_file",
        "run_date",
        "ingested_at",
        F.concat_ws(",", *null_keys).alias("null_columns"),
        F.to_json(F.struct(*entity.columns), {"ignoreNullFields": "false"}).alias(
            "raw_record"
        ),
    )


def _added_columns(entity: Entity, bronze: DataFrame) -> list[Column]:
    return [
        named(name)
        for name in bronze.columns
        if name not in (*entity.columns, *AUDIT_COLUMNS)
    ]


def _order_columns() -> dict[str, Column]:
    return {
        "lead_time_days": F.datediff("delivered_ts", "purchase_ts"),
        "delay_days": F.datediff("delivered_ts", "estimated_ts"),
        "is_on_time_delivery": rules.is_true(
            F.col("delivered_ts") <= F.col("estimated_ts")
        ),
        "order_purchase_date": F.col("purchase_ts").cast("date"),
    }


def _product_columns() -> dict[str, Column]:
    dimensions = {
        name: F.zeroifnull(name) for name in ("length_cm", "height_cm", "width_cm")
    }
    return {
        **dimensions,
        "weight_g": F.zeroifnull("weight_g"),
        "volume_cm3": rules.volume(*dimensions.values()),
        # Uses the weight before nulls default to 0, so a missing weight is not classified as light.
        "weight_class": rules.weight_class(F.col("weight_g")),
    }


def _review_columns() -> dict[str, Column]:
    return {
        "sentiment": rules.sentiment(F.col("review_score")),
        "has_comment": rules.has_comment(F.col("review_comment_message")),
    }


def _payment_columns() -> dict[str, Column]:
    return {"is_installment": read_whole_number(F.col("payment_installments")) > 1}


_DERIVED_COLUMN_BUILDERS = {
    entities.ORDERS: _order_columns,
    entities.PRODUCTS: _product_columns,
    entities.ORDER_REVIEWS: _review_columns,
    entities.ORDER_PAYMENTS: _payment_columns,
}
