"""Deterministic deduplication and top-N selection per key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (F.col(key).isNotNull() for key in keys))


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in the column named by `rank`.

    Spark also applies the limit on the map side, so each input partition shuffles at most
    `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row by `order_by`. Null is treated as a regular key value."""
    return top_per_group(df, keys, order_by, 1, rank="_position").drop("_position")
