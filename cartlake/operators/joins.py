"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.key_filter import KeyFilter, key_hash

# Broadcast threshold. With one path or ID per row, the hash table takes tens of megabytes.
BROADCAST_ROWS = 250_000


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts `table` if it is small, and otherwise splits the skewed
    partitions of `rows`. Skew handling only applies when the join shuffles both sides, but a table
    that was just deduplicated or grouped is already partitioned by the join key, which would
    leave a hot key in one task. Joining on a computed copy of the key forces that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        table.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `rows` that match a row of `keys` on all its columns. `keys` is read multiple times.

    If `keys` is too large to broadcast, a Bloom filter drops most non-matching rows before the shuffle.
    """
    join_keys = keys.columns
    # The types must match, because equal values of different types hash differently.
    if (
        rows.select(*join_keys).dtypes == keys.dtypes
        and (key_count := keys.count()) > BROADCAST_ROWS
    ):
        rows = KeyFilter(
            keys.select(key_hash(join_keys)), key_count, join_keys
        ).candidates(rows)
    return lookup_join(rows, keys, join_keys, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to narrow `rows` if `row_count` is within the threshold; otherwise the join shuffles."""
    return F.broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
