"""Read access to a marketplace's bronze, silver and gold tables."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import entities, tables
from cartlake.entities import Entity
from cartlake.functions import rules
from cartlake.operators.joins import semi_join
from cartlake.plans import geography, gold, logistics, silver
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.raw import Extract, RawSource
from cartlake.sources.table import Table
from cartlake.tables import TableSpec


def open_source(spark: SparkSession, data_dir: str) -> RawSource:
    """Open `data_dir` as a lakehouse if one exists there, otherwise as a raw extract."""
    lakehouse = Lakehouse(spark, data_dir)
    return lakehouse if lakehouse.exists() else Extract(spark, data_dir)


class Marketplace:
    """Reads each table from the source if it is materialised, otherwise derives it from the upstream layer.

    This lets the same query run on a refreshed lakehouse or a raw extract. `clock` is the as-of time
    (default: now) for evaluating open orders in the logistics fact table, materialised or not. If
    `runs_before` is set, all tables are derived using only the runs before that date.
    """

    def __init__(
        self,
        source: RawSource,
        clock: datetime | None = None,
        runs_before: date | None = None,
    ):
        self._source = source
        self._clock = clock or datetime.now(UTC)
        self._runs_before = runs_before

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, clock: datetime | None = None
    ) -> Marketplace:
        return cls(open_source(spark, data_dir), clock)

    def bronze(self, entity: Entity) -> DataFrame:
        df = self._source.bronze(entity)
        return (
            df.filter(F.col("run_date") < str(self._runs_before))
            if self._runs_before
            else df
        )

    def silver(self, entity: Entity) -> DataFrame:
        """Return the silver table for analysis. Only customers and sellers expose their audit columns."""
        return self.silver_with_lineage(entity).drop(*tables.SILVER[entity].hidden)

    def silver_with_lineage(
        self, entity: Entity, filter_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the silver table with its lineage columns: run, load time and source file.

        If `filter_df` is given, the result is semi-joined to it and a materialised table is pruned to the matching
        buckets. Unless the table is materialised, `filter_df` must contain only key columns.
        """
        stored_table = self._stored(tables.SILVER[entity])
        if stored_table:
            version = stored_table.current()
            df = stored_table.read(
                version,
                (
                    None
                    if filter_df is None
                    else stored_table.partitions_for(filter_df, version)
                ),
            )
        else:
            df = self.bronze(entity)
        if filter_df is not None:
            df = semi_join(df, filter_df)
        return df if stored_table else silver.deduplicate(entity, df)

    def gold(self, spec: TableSpec) -> DataFrame:
        stored_table = self._stored(spec)
        return stored_table.read() if stored_table else self.derive(spec)

    def derive(self, spec: TableSpec) -> DataFrame:
        """Compute a gold table from the current silver tables, ignoring any materialised copy."""
        match spec:
            case tables.DIM_DATE:
                return gold.dim_date(self._source.spark)
            case tables.DIM_PRODUCT:
                return gold.dim_product(self.products)
            case tables.DIM_CUSTOMER:
                return gold.dim_customer(self.customers, self.geolocation)
            case tables.DIM_SELLER:
                return gold.dim_seller(self.sellers, self.geolocation)
            case tables.FACT_SALES:
                return gold.fact_sales(self.items, self.orders)
            case tables.FACT_LOGISTICS:
                return gold.fact_logistics(self.orders, self._clock)
            case tables.ORDER_SUMMARY:
                return gold.order_summary(
                    self.orders, self.items, self.payments, self.reviews, self.customers
                )
        raise ValueError(f"{spec.name} is not derived from silver")

    @cached_property
    def orders(self) -> DataFrame:
        return self.silver(entities.ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.silver(entities.ORDER_ITEMS)

    @cached_property
    def payments(self) -> DataFrame:
        return self.silver(entities.ORDER_PAYMENTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.silver(entities.ORDER_REVIEWS)

    @cached_property
    def products(self) -> DataFrame:
        return self.silver(entities.PRODUCTS)

    @cached_property
    def customers(self) -> DataFrame:
        """Customers without extra source-file columns, whose names could collide in a join. Same for `sellers`."""
        return self.silver(entities.CUSTOMERS).select(
            *entities.CUSTOMERS.columns, *entities.AUDIT_COLUMNS
        )

    @cached_property
    def sellers(self) -> DataFrame:
        return self.silver(entities.SELLERS).select(
            *entities.SELLERS.columns, *entities.AUDIT_COLUMNS
        )

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.silver(entities.GEOLOCATION)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.gold(tables.DIM_DATE)

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.gold(tables.DIM_PRODUCT)

    @cached_property
    def customer_addresses(self) -> DataFrame:
        """City and state by `customer_key`: the customer dimension columns that need no geolocation join."""
        stored_table = self._stored(tables.DIM_CUSTOMER)
        customers = (
            stored_table.read()
            if stored_table
            else self.customers.withColumnsRenamed(gold.GOLD_NAMES)
        )
        return customers.select("customer_key", "customer_city", "customer_state")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.gold(tables.FACT_SALES)

    @cached_property
    def fact_logistics(self) -> DataFrame:
        stored_table = self._stored(tables.FACT_LOGISTICS)
        if not stored_table:
            return self.derive(tables.FACT_LOGISTICS)
        status = rules.recompute_delivery_status(
            F.col("delivery_status_detail"), F.col("estimated_ts"), self._clock
        )
        return stored_table.read().withColumn("delivery_status_detail", status)

    @cached_property
    def zip_positions(self) -> DataFrame:
        return geography.zip_positions(self.bronze(entities.GEOLOCATION))

    def shipments(self, positions: DataFrame) -> DataFrame:
        """Return each sold item with its weight and the seller-to-customer distance computed from `positions`."""
        return logistics.shipments(
            self.items,
            self.orders,
            self.customers,
            self.sellers,
            self.products,
            positions,
        )

    def _stored(self, spec: TableSpec) -> Table | None:
        if self._runs_before or not isinstance(self._source, Lakehouse):
            return None
        table = self._source.table(spec)
        return table if table.exists() else None
