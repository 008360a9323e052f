"""The gold rows that the silver merges since a table's last build, or the clock, can have changed."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake import tables
from cartlake.entities import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Entity,
)
from cartlake.functions import rules
from cartlake.marketplace import Marketplace
from cartlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    union_all,
)
from cartlake.operators.lineage import checkpoint
from cartlake.plans import gold
from cartlake.sources.lakehouse import Lakehouse
from cartlake.sources.table import Progress
from cartlake.tables import TableSpec

INPUTS = {
    tables.DIM_PRODUCT: (PRODUCTS,),
    tables.DIM_CUSTOMER: (CUSTOMERS, GEOLOCATION),
    tables.DIM_SELLER: (SELLERS, GEOLOCATION),
    tables.FACT_SALES: (ORDERS, ORDER_ITEMS),
    tables.FACT_LOGISTICS: (ORDERS,),
    tables.ORDER_SUMMARY: (
        ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        CUSTOMERS,
    ),
}


def get_sales_for_orders(
    market: Marketplace, touched: Iterable[DataFrame]
) -> DataFrame:
    """The sales of every `order_id` in `touched`."""
    order_ids = _distinct_keys("order_id", touched)
    return gold.fact_sales(
        *(
            market.silver_with_lineage(entity, order_ids)
            for entity in (ORDER_ITEMS, ORDERS)
        )
    )


class IncrementalBuilder:
    """Derives gold rows from the silver rows whose merge is later than the version that `recorded` names."""

    def __init__(self, lake: Lakehouse, recorded: Progress, clock: datetime):
        self._lake = lake
        self._market = Marketplace(lake, clock)
        self._recorded, self._clock = recorded, clock

    def derive(self, table: TableSpec) -> DataFrame:
        match table:
            case tables.DIM_PRODUCT:
                return gold.dim_product(self._changed(PRODUCTS))
            case tables.DIM_CUSTOMER:
                return gold.dim_customer(
                    self._parties(CUSTOMERS, "customer"), self._market.geolocation
                )
            case tables.DIM_SELLER:
                return gold.dim_seller(
                    self._parties(SELLERS, "seller"), self._market.geolocation
                )
            case tables.FACT_SALES:
                return get_sales_for_orders(
                    self._market, map(self._changed, (ORDERS, ORDER_ITEMS))
                )
            case tables.FACT_LOGISTICS:
                orders = self._market.silver_with_lineage(ORDERS)
                return gold.fact_logistics(
                    orders.filter(self._is_changed(ORDERS) | self._fell_due()),
                    self._clock,
                )
            case tables.ORDER_SUMMARY:
                return self._order_summary()
        raise ValueError(f"{table.name} is not derived from silver")

    def _is_changed(self, entity: Entity) -> Column:
        """Files of earlier merges are skipped by their statistics, and a table without a later one altogether."""
        built_from = int(self._recorded[entity.name])
        if self._lake.silver(entity).version_number() == built_from:
            return F.lit(False)
        return F.col(tables.MERGED_IN) > built_from

    def _changed(self, entity: Entity) -> DataFrame:
        return self._market.silver_with_lineage(entity).filter(self._is_changed(entity))

    def _fell_due(self) -> Column:
        """Whether an open order was promised for a time between the two clocks, whichever is the later."""
        earlier, later = sorted(
            [datetime.fromisoformat(self._recorded["clock"]), self._clock]
        )
        return ~rules.is_closed(F.col("order_status")) & F.col("estimated_ts").between(
            F.lit(earlier), F.lit(later)
        )

    def _parties(self, entity: Entity, role: str) -> DataFrame:
        """The changed customers or sellers, and the others whose zip prefix has a new point."""
        prefix = f"{role}_zip_code_prefix"
        prefixes = _distinct_keys(
            prefix,
            [self._changed(GEOLOCATION).withColumnRenamed(*GEOLOCATION.keys, prefix)],
        )
        others = self._market.silver_with_lineage(entity).filter(
            ~rules.is_true(self._is_changed(entity))
        )
        return (
            self._changed(entity)
            .unionByName(semi_join(others, prefixes))
            .select(*entity.columns)
        )

    def _order_summary(self) -> DataFrame:
        rows_of = self._market.silver_with_lineage
        of_customers = rows_of(
            ORDERS, _distinct_keys("customer_id", [self._changed(CUSTOMERS)])
        )
        # An edited review may have left another order, which only its earlier versions in bronze name.
        review_ids = _distinct_keys("review_id", [self._changed(ORDER_REVIEWS)])
        reviewed = lookup_join(
            self._lake.bronze(ORDER_REVIEWS), review_ids, "review_id", "left_semi"
        )
        changed = map(self._changed, (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS))
        order_ids = _distinct_keys("order_id", [*changed, of_customers, reviewed])

        orders = rows_of(ORDERS, order_ids)
        details = (
            rows_of(entity, order_ids)
            for entity in (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)
        )
        customers = rows_of(CUSTOMERS, _distinct_keys("customer_id", [orders])).select(
            *CUSTOMERS.columns
        )
        return gold.order_summary(orders, *details, customers)


def _distinct_keys(column: str, sources: Iterable[DataFrame]) -> DataFrame:
    """The distinct values of a column, counted, so that few are broadcast and none prune the whole join."""
    values = checkpoint(union_all(rows.select(column) for rows in sources).distinct())
    count = values.count()
    return broadcast_if_small(values, count) if count else values.limit(0)
