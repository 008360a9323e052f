"""A sharded table of all n-gram counts in a corpus, and the join that looks them up for blocks of text.

N-grams are sharded by a hash of all their words and deduplicated within each block, so neither common phrases nor
contexts with many continuations cause skew. Each row holds all of one block's data for one shard, packed into about
six bytes per n-gram. The table is bucketed by shard, so the join shuffles only the lookup requests and responses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus
from cartlake.llm.batches import avalanche, sizes_to_offsets, run_start_mask
from cartlake.llm.packing import pack, unpack
from cartlake.llm.tasks import map_batches
from cartlake.llm.word_codes import SMALL_CODE_BYTES, WordCodes, iter_blocks, rank_words

SHARD_WORDS = 1 << 19

# Row indices of a count matrix. COUNT is the frequency of a highest-order n-gram, or the continuation count (distinct
# preceding words) of a shorter one. TOTAL sums COUNT over its extensions; FOLLOWERS counts those with COUNT 1, 2 and 3+.
COUNT, TOTAL, FOLLOWERS = 0, 1, slice(2, 5)

_COUNT_ROWS = 5
_COUNT_BYTES, _GAP_BYTES = 2, 6
_EMPTY_KEY = np.uint64(0x6A09E667F3BCC908)
# Maximum number of words a task handles lookups for, as a multiple of `shard_words`.
_MAX_LOOKUP_RATIO = 4
_CELL_SCHEMA = "shard int, words binary, counts binary"


@dataclass(frozen=True)
class NgramCounts:
    """Sharded counts. `table` has one row per `shard` and n-gram `length`, with packed `words` and `counts` in key order.

    A row's `spectrum` holds the sum of COUNT, followed by the number of n-grams with a COUNT of 1, 2, 3, 4 and 5+.
    """

    order: int
    shards: int
    shard_words: int
    codes: Broadcast[WordCodes]
    table: DataFrame


def count_ngrams(
    texts: DataFrame, order: int, shard_words: int = SHARD_WORDS
) -> NgramCounts:
    """Count the n-grams in every row's `text`, using one shuffle per length and one shard per `shard_words` words."""
    spark = texts.sparkSession
    texts = texts.select(corpus.text().alias("text"))
    word_codes, corpus_size = rank_words(texts)
    codes = spark.sparkContext.broadcast(word_codes)
    n_shards = corpus_size // shard_words + 1

    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_blocks(batches):
            stream, n_words = codes.value.encode(rows["text"], order - 1)
            words = stream[
                target_positions(n_words, order) + np.arange(1 - order, 1)[:, None]
            ]
            yield _pack_cells(words, np.ones_like(words[:1]), n_shards)

    def count_lower_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, counts in (
            cell for batch in batches for cell in _unpack_cells(batch)
        ):
            yield _pack_cells(*_suffixes_and_contexts(words, counts[COUNT]), n_shards)

    schema = f"{_CELL_SCHEMA}, length int, spectrum array<long>"
    with corpus.bucketed_table(spark, schema, "shard", n_shards) as append:
        cells = map_batches(texts, count_highest_order, _CELL_SCHEMA)
        for length in range(order, 0, -1):
            table = append(cells.groupBy("shard").applyInArrow(_merge_cells, schema))
            cells = map_batches(
                table.filter(F.col("length") == length).select("words", "counts"),
                count_lower_order,
                _CELL_SCHEMA,
            )
    return NgramCounts(order, n_shards, shard_words, codes, table)


def join_counts(blocks: DataFrame, counts: NgramCounts) -> DataFrame:
    """Look up counts for each `block` of packed `codes` of length `size`, returning rows for `counts_by_position`.

    If the blocks are much larger than the training corpus, the join is salted across several replicas of each shard.
    """
    order = counts.order
    n_shards = counts.shards
    table = counts.table.select("shard", "words", "counts")
    total_size = blocks.select(F.sum("size")).first()[0] or 1
    n_replicas = math.ceil(
        total_size / (n_shards * counts.shard_words * _MAX_LOOKUP_RATIO)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, codes in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["codes"])
        ):
            keys = np.sort(_stream_keys(unpack(codes.as_py())[0], order), axis=None)
            keys = keys[run_start_mask(keys)]
            shard_ids, spans = _split_by_shard(keys, n_shards)
            deltas = [
                pack(np.diff(keys[None, span], prepend=np.uint64(0)), _GAP_BYTES)
                for span in spans
            ]
            columns = [
                shard_ids + block_id % n_replicas * n_shards,
                np.full(len(deltas), block_id),
                deltas,
            ]
            yield pa.record_batch(columns, ["shard", "block", "gaps"])

    if n_replicas > 1:
        replica_ids = F.sequence(
            "shard", F.lit(n_replicas * n_shards - 1), F.lit(n_shards)
        )
        table = table.withColumn("shard", F.explode(replica_ids))
    requests = map_batches(
        blocks.select("block", "codes"),
        build_requests,
        "shard int, block long, gaps binary",
    )
    cogrouped = requests.groupBy("shard").cogroup(table.groupBy("shard"))
    return cogrouped.applyInArrow(
        _lookup_counts, "shard int, block long, found binary, counts binary"
    )


def counts_by_position(
    stream: np.ndarray, order: int, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's count matrix and the column index of each n-gram, by length and end position.

    The first column is all zeros and represents unseen n-grams.
    """
    responses = responses.sort_by("shard")
    found = np.hstack([unpack(cell.as_py())[0] for cell in responses["found"]]).view(
        np.int64
    )
    counts = np.hstack(
        [
            np.zeros((_COUNT_ROWS, 1), np.uint64),
            *(unpack(cell.as_py()) for cell in responses["counts"]),
        ]
    )
    keys = _stream_keys(stream, order).ravel()
    sort_indices, is_first = _argsort_with_run_starts(keys)
    columns = np.empty(len(keys), np.int64)
    columns[sort_indices] = (np.cumsum(found) * found)[np.cumsum(is_first) - 1]
    return counts.view(np.int64), columns.reshape(order, -1)


def target_positions(n_words: np.ndarray, order: int) -> np.ndarray:
    """Return the positions of words and end markers in a stream where each text has `order - 1` start markers."""
    marker_offsets = (order - 1) * np.arange(1, len(n_words) + 1)
    return np.arange(sizes_to_offsets(n_words + 1)[-1]) + np.repeat(
        marker_offsets, n_words + 1
    )


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return avalanche(keys + words)


def _keys(words: np.ndarray) -> np.ndarray:
    """Hash the n-gram in each column to a 64-bit key."""
    return reduce(_extend_keys, words, _EMPTY_KEY)


def _stream_keys(stream: np.ndarray, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each position, with one row per n-gram length."""
    keys = [_extend_keys(_EMPTY_KEY, stream)]
    while len(keys) < order:
        keys.append(_extend_keys(np.roll(keys[-1], 1), stream))
    return np.stack(keys)


def _argsort_with_run_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys`, and a mask marking the start of each run of equal keys.

    `np.sort` is much faster than `np.argsort`, so the first pass packs the indices into the keys' low bits. That leaves
    very few keys out of order, which a merge sort then fixes in linear time.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_indices = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    nearly_sorted = keys[sort_indices]
    correction = np.argsort(nearly_sorted, kind="stable")
    return sort_indices[correction], run_start_mask(nearly_sorted[correction])


def _split_by_shard(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, list[slice]]:
    """Range-partition the sorted `keys`, returning the IDs of the non-empty shards and the slice of keys for each."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], list(map(slice, starts, [*starts[1:], len(keys)]))


def _aggregate_counts(
    words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by n-gram and return the sorted keys, their words and their summed counts."""
    keys = _keys(words)
    sort_indices, is_first = _argsort_with_run_starts(keys)
    starts = np.flatnonzero(is_first)
    sums = np.stack([np.add.reduceat(row[sort_indices], starts) for row in counts])
    return keys[sort_indices[starts]], words.take(sort_indices[starts], axis=1), sums


def _pack_cells(words: np.ndarray, counts: np.ndarray, n_shards: int) -> pa.RecordBatch:
    keys, words, counts = _aggregate_counts(words, counts)
    shard_ids, spans = _split_by_shard(keys, n_shards)
    columns = (
        pa.array([pack(matrix[:, span], width) for span in spans], pa.binary())
        for matrix, width in ((words, SMALL_CODE_BYTES), (counts, _COUNT_BYTES))
    )
    return pa.record_batch([shard_ids, *columns], ["shard", "words", "counts"])


def _unpack_cells(
    cells: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (unpack(words.as_py()), unpack(counts.as_py()))
        for words, counts in zip(cells["words"], cells["counts"])
    )


def _merge_cells(cells: pa.Table) -> pa.Table:
    _, words, counts = _aggregate_counts(*map(np.hstack, zip(*_unpack_cells(cells))))
    count = counts[COUNT].view(np.int64)
    return pa.table(
        {
            "shard": cells["shard"][:1],
            "words": [pack(words, SMALL_CODE_BYTES)],
            "counts": [pack(counts, _COUNT_BYTES)],
            "length": pa.array([len(words)], pa.int32()),
            "spectrum": [
                [count.sum(), *np.bincount(np.minimum(count, 5), minlength=6)[1:]]
            ],
        }
    )


def _suffixes_and_contexts(
    words: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's suffix and context (both one word shorter) and its contribution to their counts."""
    words = words[:, count > 0]
    count = count[count > 0]
    counts = np.zeros((_COUNT_ROWS, 2, len(count)), np.uint64)
    counts[COUNT, 0], counts[TOTAL, 1], counts[FOLLOWERS, 1] = (
        1,
        count,
        [count == 1, count == 2, count > 2],
    )
    return np.hstack([words[1:], words[:-1]]), counts.reshape(_COUNT_ROWS, -1)


def _lookup_counts(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each block's requested keys in the shard, returning a mask of the keys found and their counts."""
    # A zero-count sentinel with the maximum key keeps every `searchsorted` result in bounds.
    keys = [np.array([np.iinfo(np.uint64).max], np.uint64)]
    counts = [np.zeros((_COUNT_ROWS, 1), np.uint64)]
    for words, cell_counts in _unpack_cells(shard if len(questions) else shard[:0]):
        keys.append(_keys(words))
        counts.append(
            np.pad(cell_counts, ((0, _COUNT_ROWS - len(cell_counts)), (0, 0)))
        )
    keys = np.concatenate(keys)
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    counts = np.hstack(counts)

    masks, matched_counts = [], []
    for deltas in questions["gaps"]:
        requested_keys = np.cumsum(unpack(deltas.as_py()))
        positions = np.searchsorted(keys, requested_keys)
        found = keys[positions] == requested_keys
        masks.append(pack(found[None].astype(np.uint64), 1))
        matched_counts.append(
            pack(counts.take(sort_indices[positions[found]], axis=1), _COUNT_BYTES)
        )
    packed = (pa.array(column, pa.binary()) for column in (masks, matched_counts))
    return pa.table(
        [questions["shard"], questions["block"], *packed],
        ["shard", "block", "found", "counts"],
    )
