"""Remove long repeated byte strings using a sparse suffix array that is sorted per bucket.

1. Only suffixes that start at an anchor are indexed (see `windows`); every repeated string contains an anchor.
2. Suffixes are bucketed by their leading bytes. Singleton buckets need no sorting, so their text is not shuffled.
3. The remaining suffixes are shuffled as pieces: the bytes on both sides of an anchor that its windows cover.
   Identical pieces are combined before the shuffle, and oversized buckets are split using longer prefixes.
4. Each bucket is deep-shallow sorted twice, forwards and backwards from the anchors. The two longest common prefix
   (LCP) arrays identify repeated windows exactly. Hashes are used only for bucket assignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, windows
from cartlake.llm.batches import text_bytes, rebatch_by_key
from cartlake.llm.corpus import KEY
from cartlake.llm.suffix_sort import deep_shallow_sort
from cartlake.llm.tasks import arrow_array_udf, map_batches
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.lineage import Stage

MIN_BYTES = 200
BUCKET_CAPACITY = 50_000
_ANCHOR_BYTES = 32


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length `min_bytes` that occurs more than once in the corpus.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal half-open byte ranges) and `kept` (the remaining bytes).
    `kept` is binary because a span boundary may fall inside a character. All occurrences are removed, including
    overlapping ones and repeats within a document. Matches never cross document boundaries. Null, empty or shorter
    texts lose no bytes; duplicate rows of at least `min_bytes` lose all of them. See `cartlake.llm` for other edge cases.

    `bucket_capacity` limits how many pieces a task sorts per bucket. It does not affect the result.
    """
    ngram_size = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    with corpus.temp_staging(docs.sparkSession) as stage:
        runs = stage(windows.anchored_runs(docs, text_bytes, min_bytes, ngram_size))
        repeated_ngrams = (
            runs.groupBy("gram").count().filter("count > 1").select("gram")
        )
        candidates = stage(
            lookup_join(runs, repeated_ngrams, "gram", "left_semi").drop("gram")
        )

        pieces = _extract_pieces(windows.texts_with_runs(docs, candidates), min_bytes)
        buckets = _assign_bounded_buckets(
            pieces, min_bytes, min_bytes - ngram_size + 1, bucket_capacity, stage
        )
        marks = corpus.stage(
            windows.marks_by_document(candidates, _unique_windows(buckets, min_bytes))
        )
    return windows.apply_marks(
        docs, marks, lambda text, marks: _remove_repeated_bytes(text, marks, min_bytes)
    )


def _extract_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract each run's `bytes`, with their `start` offset in the document and the `anchor` offset within them."""
    runs = texts.select(
        *KEY, F.col("text").cast("binary").alias("bytes"), "runs"
    ).select("*", F.inline("runs"))
    return runs.select(
        *KEY,
        F.col("first").alias("start"),
        F.expr(f"substring(bytes, first + 1, last - first + {min_bytes})").alias(
            "bytes"
        ),
        F.expr("anchor - first").alias("anchor"),
        F.lit(1).cast("long").alias("copies"),
    )


def _assign_bounded_buckets(
    pieces: DataFrame, min_bytes: int, lookback: int, capacity: int, stage: Stage
) -> DataFrame:
    """Deduplicate pieces and assign each a `bucket`. A piece's position is only meaningful when `copies` is 1.

    Windows start less than `lookback` bytes before their anchor, so they all contain the `min_bytes - lookback + 1`
    bytes starting at it, which form the bucket key. When `lookback` is 1, the key is the whole window and each
    bucket holds a single piece.
    """
    levels = []
    while True:
        distinct_pieces = pieces.groupBy("bytes", "anchor").agg(
            F.sum("copies").alias("copies"),
            *(F.min(name).alias(name) for name in (*KEY, "start")),
        )
        prefix = F.expr(f"substring(bytes, anchor + 1, {min_bytes - lookback + 1})")
        bucketed = stage(distinct_pieces.withColumn("bucket", F.xxhash64(prefix)))
        oversized = stage(
            bucketed.groupBy("bucket")
            .count()
            .filter(F.col("count") > capacity)
            .select("bucket")
        )
        if lookback == 1 or oversized.isEmpty():
            return union_all([*levels, bucketed])
        levels.append(lookup_join(bucketed, oversized, "bucket", "left_anti"))
        lookback = math.isqrt(lookback)
        pieces = _shift_anchors(
            lookup_join(bucketed, oversized, "bucket", "left_semi"), min_bytes, lookback
        )


def _shift_anchors(pieces: DataFrame, min_bytes: int, lookback: int) -> DataFrame:
    """Shift each window's anchor back by a multiple of `lookback`.

    Identical windows shift by the same amount, so they still share a bucket.
    """
    last_window = F.length("bytes") - min_bytes
    steps = F.sequence(
        F.floor((F.col("anchor") - last_window) / lookback),
        F.floor(F.col("anchor") / lookback),
    )
    anchor = (F.col("anchor") - F.col("step") * lookback).cast("int")
    first = F.greatest(anchor - lookback + 1, F.lit(0))
    last = F.least(anchor, last_window)
    return pieces.withColumn("step", F.explode(steps)).select(
        *KEY,
        (F.col("start") + first).alias("start"),
        F.substring("bytes", first + 1, last - first + min_bytes).alias("bytes"),
        (anchor - first).alias("anchor"),
        "copies",
    )


def _unique_windows(buckets: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ranges of unique windows before each piece's first repeated window and after its last.

    Windows in between are skipped because those two already cover all of their bytes.
    """

    def find_unique_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pieces in rebatch_by_key(batches, "bucket"):
            texts = pieces["bytes"].to_numpy(False)
            start = pieces["start"].to_numpy()
            window_counts = np.fromiter(map(len, texts), np.int32) - min_bytes + 1
            first_repeat, last_repeat = _repeated_windows(
                texts, pieces["anchor"].to_numpy(), window_counts, min_bytes
            )
            for first, last in (
                (np.zeros_like(window_counts), first_repeat - 1),
                (last_repeat + 1, window_counts - 1),
            ):
                ranges = pa.record_batch(
                    [*pieces.select(KEY).columns, start + first, start + last],
                    column_names,
                )
                yield ranges.filter(
                    (first <= last) & (pieces["copies"].to_numpy() == 1)
                )

    column_names = [*KEY, "first", "last"]
    sorted_pieces = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_pieces,
        find_unique_ranges,
        "key_id long, key_text int, first int, last int",
    )


def _repeated_windows(
    texts: np.ndarray, anchors: np.ndarray, window_counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's first and last window that also occurs in another piece, or an empty range if none does."""
    forward = _SuffixArray(
        [text[anchor:] for text, anchor in zip(texts, anchors.tolist())]
    )
    backward = _SuffixArray(
        [text[:anchor][::-1] for text, anchor in zip(texts, anchors.tolist())]
    )
    first_repeat = window_counts.copy()
    last_repeat = window_counts - 1
    for offset in range(anchors.max() + 1):
        eligible = np.flatnonzero(
            (backward.longest >= offset) & (forward.longest >= min_bytes - offset)
        )
        if len(eligible):
            keys = backward.intervals(offset, eligible) * (
                len(texts) + 1
            ) + forward.intervals(min_bytes - offset, eligible)
            _, window_ids, occurrences = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            repeated = eligible[occurrences[window_ids] > 1]
            new_matches = repeated[first_repeat[repeated] == window_counts[repeated]]
            last_repeat[new_matches], first_repeat[repeated] = (
                anchors[new_matches] - offset,
                anchors[repeated] - offset,
            )
    return first_repeat, last_repeat


class _SuffixArray:
    """Suffix array holding each suffix's `rank` and its maximum LCP with any other suffix (`longest`)."""

    def __init__(self, suffixes: list[bytes]):
        order, self.shared = deep_shallow_sort(suffixes)
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.longest = np.maximum(self.shared, np.append(self.shared[1:], 0))[self.rank]

    def intervals(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return LCP interval IDs for the suffixes at `indices`. IDs match when the first `prefix_length` bytes do."""
        return np.cumsum(self.shared < prefix_length)[self.rank[indices]]


def _remove_repeated_bytes(text: Column, marks: Column, min_bytes: int) -> Column:
    @arrow_array_udf(
        "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"
    )
    def remove_bytes(texts: pa.Array, marks: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        remove_mask = windows.repeated_window_mask(marks, offsets, min_bytes)
        boundaries = np.unique(
            np.concatenate([*windows.mask_to_ranges(remove_mask), offsets])
        )
        starts, ends = (
            bounds[remove_mask[boundaries[:-1]]]
            for bounds in (boundaries[:-1], boundaries[1:])
        )
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        cum_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
        buffers = [
            None,
            pa.py_buffer((offsets - cum_removed).astype(np.int32)),
            pa.py_buffer(data[~remove_mask]),
        ]
        fields = {
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cum_removed),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
            "kept": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return remove_bytes(text.cast("binary"), marks)
