"""A fixed-size blocked Bloom filter for 64-bit hashes. Each hash sets all its bits in one 64-bit word, its slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 20
_SHIFTS = (0, 6, 12, 18)


def slot_index(column: str) -> Column:
    return F.shiftrightunsigned(column, 64 - SLOT_BITS).alias("slot")


def bit_mask(column: str) -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _SHIFTS
        )
    )


def apply_bloom_filter(df: DataFrame, members_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose hash is in `members_df`, plus a few false positives.

    Only the filter is broadcast, and `df` is not shuffled.
    """
    filter_df = members_df.groupBy(slot_index(column)).agg(
        F.bit_or(bit_mask(column)).alias("word")
    )
    joined_df = df.select("*", slot_index(column)).join(F.broadcast(filter_df), "slot")
    return joined_df.filter(
        F.col("word").bitwiseAND(bit_mask(column)) == bit_mask(column)
    ).select(*df.columns)
