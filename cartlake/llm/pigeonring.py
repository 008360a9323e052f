"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m = distance + 1 segments. If two fingerprints are within the distance, there is a
starting segment from which every chain of l consecutive segments differs in at most l * distance / m bits: zero for one
segment, one for two, and so on. The first segments of the chain form the shuffle key: two, or more when there are so
many fingerprints that unrelated ones would overfill every bucket. Longer chains prune the candidate pairs within a
bucket, and only the remaining pairs get the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import rebatch_by_key
from cartlake.llm.corpus import stage
from cartlake.llm.tasks import map_batches
from cartlake.operators.joins import lookup_join
from cartlake.sources import frames

BUCKET_CAPACITY = 512
# Number of blocks per segment. A key omits one block for each bit in which its chain may differ.
_BLOCKS = 4
_MAX_KEY_SEGMENTS = 4
# Approximate bucket size at which comparing a fingerprint with the other members costs as much as shuffling it.
_MEMBERS_PER_SHUFFLE = 128


def spanning_links(
    fingerprints: DataFrame,
    distance: int,
    capacity: int = BUCKET_CAPACITY,
    key_segments: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of the similarity graph of distinct `fingerprint`s.

    Two fingerprints are adjacent if their Hamming distance is at most `distance`. Tasks emit a spanning forest of the
    pairs they find, so a dense cluster produces few edges per member. `key_segments` defaults to the result of
    `choose_key_segments` for the row count. Neither it nor `capacity` affects the components.
    """
    if not 0 <= distance < 32:
        raise ValueError("the bit distance must be from 0 to 31")
    rings, key_segments = _rings(distance), key_segments or choose_key_segments(
        fingerprints.count(), distance
    )
    chain_masks = np.bitwise_or.accumulate(
        np.array([list(map(_mask, ring)) for ring in rings], np.uint64), axis=1
    )
    keys = (
        {"start": start, "mask": int(np.uint64(mask).view(np.int64))}
        for start, ring in enumerate(rings)
        for mask in _key_masks(ring, key_segments, distance)
    )
    keyed_df = fingerprints.select(
        "fingerprint",
        F.inline(frames.literal_array(keys, "struct<start: int, mask: long>")),
    )
    bucket = F.xxhash64("start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucketed_df = keyed_df.withColumn("bucket", bucket).drop("mask")

    def build_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            values, node_ids = np.unique(
                batch["fingerprint"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(values))
            for left, right in _find_near_pairs(batch, chain_masks, distance):
                roots = _union_sets(roots, node_ids[left], node_ids[right])
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield pa.record_batch(
                [values[non_roots], values[roots[non_roots]]], ["a", "b"]
            )

    tiled_df = (
        _split_into_tiles(bucketed_df, capacity)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiled_df, build_spanning_edges, "a long, b long").distinct()


def choose_key_segments(count: int, distance: int) -> int:
    """Return the number of key segments with the lowest estimated cost for `count` fingerprints.

    More segments mean more keys to shuffle but smaller buckets to compare.
    """

    def estimate_cost(n_segments: int) -> float:
        masks = (
            mask
            for ring in _rings(distance)
            for mask in _key_masks(ring, n_segments, distance)
        )
        return sum(
            1 + count / 2 ** mask.bit_count() / _MEMBERS_PER_SHUFFLE for mask in masks
        )

    return min(range(2, _MAX_KEY_SEGMENTS + 1), key=estimate_cost)


def _rings(distance: int) -> list[list[np.ndarray]]:
    """Return every rotation of the segment ring, with each segment as an array of bit positions."""
    segments = np.array_split(np.arange(64), max(distance + 1, 2))
    return [segments[start:] + segments[:start] for start in range(len(segments))]


def _key_masks(ring: list[np.ndarray], n_segments: int, distance: int) -> list[int]:
    """Return the key bitmasks over the first `n_segments` segments.

    Fingerprints whose chains all stay within their distance thresholds are equal under at least one mask.
    """
    candidates = {(0, 0)}
    for length, segment in enumerate(ring[:n_segments], 1):
        threshold, blocks = length * distance // len(ring), list(
            map(_mask, np.array_split(segment, _BLOCKS))
        )
        candidates = {
            (mask | sum(included_blocks), n_omitted + n_to_omit)
            for mask, n_omitted in candidates
            for n_to_omit in range(min(threshold - n_omitted, _BLOCKS) + 1)
            for included_blocks in combinations(blocks, _BLOCKS - n_to_omit)
        }
    # A mask that omits fewer blocks than allowed is redundant: another mask matches all of its pairs.
    return sorted(mask for mask, n_omitted in candidates if n_omitted == threshold)


def _mask(bits: np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits)


def _split_into_tiles(bucketed_df: DataFrame, capacity: int) -> DataFrame:
    """Salt skewed buckets into sub-buckets of about `capacity` rows and assign a `tile` to each sub-bucket pair."""
    sizes_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / capacity).alias("parts")
    )
    sized_df = lookup_join(
        bucketed_df, stage(sizes_df.filter("parts > 1")), "bucket", "left"
    ).fillna(1, "parts")
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    replicated_df = sized_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile = F.xxhash64("bucket", F.least(salt, "other"), F.greatest(salt, "other"))
    return replicated_df.select(tile.alias("tile"), "start", "fingerprint")


def _find_near_pairs(
    batch: pa.RecordBatch, chain_masks: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of same-tile pairs within `distance` bits, in order of increasing row offset."""
    tile_ids = batch["tile"].to_numpy()
    starts = batch["start"].to_numpy()
    bits = batch["fingerprint"].to_numpy().view(np.uint64)
    rows = np.arange(len(tile_ids))
    remaining_in_tile = np.searchsorted(tile_ids, tile_ids, "right") - rows - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = left = rows[remaining_in_tile[rows] >= offset]
        diff_bits = bits[left] ^ bits[left + offset]
        for length in range(2, len(chain_masks)):
            threshold = length * distance // len(chain_masks)
            is_candidate = (
                np.bitwise_count(diff_bits & chain_masks[starts[left], length - 1])
                <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= distance]
        yield left, left + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets using union-find. Path compression points every node at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
