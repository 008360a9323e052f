"""Bloom filter for pre-filtering rows by key without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is four 64-bit words, and a key sets one bit in each. At 16 keys, the false positive rate is about 0.5%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 16
# Caps the broadcast bitset at 8 MB. Above four million keys, the false positive rate increases.
MAX_BLOCKS = 250_000


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("key_hash")


class KeyFilter:
    """A Bloom filter over about `count` values in the `key_hash` column of `hashes`, stored as a broadcast table.

    Rows with the same key always get the same result, so only the `candidates` need an exact join or ranking.
    """

    def __init__(self, hashes: DataFrame, count: int, keys: Sequence[str]):
        self._keys = keys
        self._size = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_index, masks = self._address(F.col("key_hash"))
        word_aggs = (F.bit_or(mask).alias(name) for name, mask in masks.items())
        self._blocks = F.broadcast(
            hashes.groupBy(block_index.alias("_block")).agg(*word_aggs)
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of `candidates`: rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        block_index, masks = self._address(F.xxhash64(*self._keys))
        bit_checks = (
            self._blocks[name].bitwiseAND(mask) != 0 for name, mask in masks.items()
        )
        return df.join(
            self._blocks, [self._blocks["_block"] == block_index, *bit_checks], how
        )

    def _address(self, hash_col: Column) -> tuple[Column, dict[str, Column]]:
        """Return a hash's block index and its bit mask for each word in that block."""
        bit_positions = (
            F.shiftright(hash_col, 6 * word_index).bitwiseAND(63).cast("int")
            for word_index in range(_WORDS_PER_BLOCK)
        )
        masks = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        block_index = F.pmod(
            F.shiftright(hash_col, 6 * _WORDS_PER_BLOCK), F.lit(self._size)
        )
        return block_index, {
            f"_word_{word_index}": mask for word_index, mask in enumerate(masks)
        }
