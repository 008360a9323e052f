"""Cluster and Z-order rows so that key lookups can skip most files using Parquet min/max statistics."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.sources import frames

# Each key is ranked into 2**10 quantile bins, with boundaries estimated from a fixed-size sample.
_RANK_BITS = 10
_SAMPLE_ROWS = 8 << _RANK_BITS


def cluster(
    df: DataFrame, columns: Sequence[str], row_keys: Sequence[str]
) -> DataFrame:
    """Range-partition and sort `df` by `columns`; `row_keys` allow a hot value to span multiple partitions."""
    sort_cols = list(dict.fromkeys([*columns, *row_keys]))
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def z_order(
    df: DataFrame,
    leading_cols: Sequence[str],
    columns: Sequence[str],
    row_keys: Sequence[str],
) -> DataFrame:
    """Sort `df` by `leading_cols`, then along a Z-order curve over the ranks of up to six `columns`.

    Z-ordering preserves data locality across all the columns, not just the first.
    """
    if len(columns) * _RANK_BITS > 63:
        raise ValueError(
            f"cannot interleave {len(columns)} columns in one 64-bit value"
        )
    # The sample only determines the bin boundaries; every row is rewritten.
    fraction = _SAMPLE_ROWS / max(df.count(), _SAMPLE_ROWS)
    sample = df.select(*columns).sample(fraction, seed=0).collect()

    ranked_df = df
    for column in columns:
        ranked_df = _with_rank(
            ranked_df,
            column,
            sorted(row[column] for row in sample if row[column] is not None),
        )
    z_values_df = ranked_df.withColumn(
        "_z", interleave_bits([F.col(f"_rank_{column}") for column in columns])
    )
    return cluster(
        z_values_df.select(*df.columns, "_z"), [*leading_cols, "_z"], row_keys
    ).drop("_z")


def interleave_bits(ranks: Sequence[Column], bits: int = _RANK_BITS) -> Column:
    """Return the Morton code of `ranks`; the first rank supplies the most significant bit."""
    shifted_bits = (
        F.shiftleft(F.getbit(rank, F.lit(bit)).cast("long"), bit * len(ranks) + offset)
        for offset, rank in enumerate(reversed(ranks))
        for bit in range(bits)
    )
    return reduce(operator.add, shifted_bits)


def _with_rank(df: DataFrame, column: str, sample: Sequence) -> DataFrame:
    """Add each value's quantile bin in the sorted `sample` using bitwise binary search. Nulls go to bin 0."""
    lower_bounds = (
        [
            sample[bin_index * len(sample) >> _RANK_BITS]
            for bin_index in range(1 << _RANK_BITS)
        ]
        if sample
        else []
    )
    boundaries = frames.literal_array(lower_bounds, dict(df.dtypes)[column])
    rank_col = f"_rank_{column}"
    df = df.withColumn(rank_col, F.lit(0))
    for bit in reversed(range(_RANK_BITS)):
        probe = F.col(rank_col) + (1 << bit)
        df = df.withColumn(
            rank_col,
            F.when(F.col(column) >= F.get(boundaries, probe), probe).otherwise(
                F.col(rank_col)
            ),
        )
    return df
