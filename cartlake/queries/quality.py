"""Data quality queries that detect issues in the raw data and measure their impact on reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartlake import tables
from cartlake.entities import (
    ENTITIES,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    SILVER_ENTITIES,
    Entity,
    ColumnType,
)
from cartlake.jobs.silver import quarantine
from cartlake.marketplace import Marketplace, open_source
from cartlake.plans import audits, geography, history, profiling
from cartlake.queries.common import output_lake


def _read_bronze(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity]
) -> dict[Entity, DataFrame]:
    source = open_source(spark, data_dir)
    return {entity: source.bronze(entity) for entity in entities}


def bronze_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's bronze loads with its manifest entries, flagging duplicate and unlogged loads."""
    source = open_source(spark, data_dir)
    return audits.manifest_audit(source.manifest(), map(source.bronze, ENTITIES))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, empty values, maximum length and approximate cardinality."""
    return profiling.column_profile(_read_bronze(spark, data_dir, ENTITIES))


def bronze_run_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, new keys and resent keys per entity and run, to detect truncated or duplicate exports."""
    return profiling.run_volumes(_read_bronze(spark, data_dir, SILVER_ENTITIES))


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that permissive casting silently converts to null, per typed column."""
    typed_entities = (
        entity
        for entity in ENTITIES
        if set(entity.columns.values()) != {ColumnType.TEXT}
    )
    return profiling.cast_failures(_read_bronze(spark, data_dir, typed_entities))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in bronze, and those with conflicting rows, per entity."""
    versioned_entities = (
        entity for entity in SILVER_ENTITIES if entity is not GEOLOCATION
    )
    return profiling.duplicate_keys(_read_bronze(spark, data_dir, versioned_entities))


def null_key_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the bronze rows that cannot be merged because a key column is null."""
    lake = output_lake(spark, data_dir, output_dir)
    quarantine(lake, {entity: lake.bronze(entity) for entity in SILVER_ENTITIES})
    return lake.table(tables.QUARANTINE).read()


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys and zip prefixes, which cause dropped rows or missing coordinates in the star schema."""
    market = Marketplace.open(spark, data_dir)
    return audits.find_orphan_keys(market.silver, market.bronze)


def label_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of statuses, payment types, categories and states that split report groups."""
    return audits.label_variants(Marketplace.open(spark, data_dir).silver)


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order timestamps that are missing, outside the calendar range or out of sequence; one row per violation."""
    return audits.timeline_violations(
        Marketplace.open(spark, data_dir).silver_with_lineage(ORDERS)
    )


def revenue_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all bronze item rows and amounts with reported revenue, by the stage at which rows are dropped."""
    market = Marketplace.open(spark, data_dir)
    return audits.revenue_reconciliation(market.bronze(ORDER_ITEMS), market.orders)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's change to reported monthly revenue from late-arriving rows and corrections."""
    source = open_source(spark, data_dir)
    return history.revenue_restatements(
        source.bronze(ORDER_ITEMS), source.bronze(ORDERS)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total with the amount paid, to the cent."""
    market = Marketplace.open(spark, data_dir)
    return audits.payment_reconciliation(market.items, market.payments)


def geo_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each zip prefix's distinct geolocation points."""
    return geography.zip_centroids(open_source(spark, data_dir).bronze(GEOLOCATION))


def geo_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geolocation points more than 25 km from the median coordinates of their zip prefix."""
    return geography.outlier_points(open_source(spark, data_dir).bronze(GEOLOCATION))


def geo_misplaced_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip prefixes whose dimension coordinates are outliers or unparseable, with the affected customers."""
    market = Marketplace.open(spark, data_dir)
    return geography.misplaced_prefixes(
        market.geolocation, market.bronze(GEOLOCATION), market.customers
    )


def zip_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical city name per zip prefix, chosen by majority vote among its spelling variants."""
    return geography.city_names(open_source(spark, data_dir).bronze(GEOLOCATION))
