"""Encode texts as streams of 64-bit word codes. Frequent words get small codes so that they compress well."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus
from cartlake.llm.batches import Words, sizes_to_offsets, slice_batch
from cartlake.llm.tasks import map_batches

# Block size for counting and scoring texts. Identical n-grams are combined within each block.
BLOCK_BYTES = 4 << 20
SMALL_CODE_BYTES = 3

_BEGIN, _END = 0, 1
_SLOTS = 1 << 19


@dataclass(frozen=True)
class WordCodes:
    """Fixed-size hash table storing the hash and rank of the most frequent word in each slot.

    All other words use their hash as their code, so every word has its own code regardless of vocabulary size.
    """

    hashes: np.ndarray
    ranks: np.ndarray

    def encode(
        self, texts: pa.Array, n_bos_tokens: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated codes of all texts and the word count of each.

        Each text is preceded by `n_bos_tokens` BOS tokens and followed by one EOS token.
        """
        hashes, counts = _word_hashes(texts)
        slots = hashes.view(np.int64) & _SLOTS - 1
        offsets = sizes_to_offsets(counts + n_bos_tokens + 1)
        stream = np.full(offsets[-1], _BEGIN, np.uint64)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[:-1, None] + np.arange(n_bos_tokens)] = False
        stream[offsets[1:] - 1], is_word[offsets[1:] - 1] = _END, False
        stream[is_word] = np.where(
            self.hashes[slots] == hashes, self.ranks[slots], hashes
        )
        return stream, counts


def rank_words(texts: DataFrame) -> tuple[WordCodes, int]:
    """Return frequency-ranked codes for the non-null `text` column, and the total count of words and EOS tokens."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            hashes, counts = np.unique(
                _word_hashes(block["text"])[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                [np.append(hashes, _END), np.append(counts, len(block))],
                ["hash", "count"],
            )

    words = (
        map_batches(texts, count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    slots = words.groupBy(F.pmod("hash", F.lit(_SLOTS))).agg(
        F.max_by("hash", "count").alias("hash"), F.sum("count").alias("count")
    )
    with corpus.temp_staging(texts.sparkSession) as stage:
        ranked = (
            stage(slots.select("hash", "count"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
    top_hashes = ranked["hash"].to_numpy()
    codes = WordCodes(np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.uint32))
    codes.hashes[top_hashes % _SLOTS] = top_hashes.view(np.uint64)
    codes.ranks[top_hashes % _SLOTS] = _END + 1 + np.arange(len(top_hashes))
    return codes, int(ranked["count"].to_numpy().sum())


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (block for batch in batches for block in slice_batch(batch, BLOCK_BYTES))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = zip(
        *(
            (words.hashes(), words.counts)
            for words in map(Words, slice_batch(texts, 1 << 17))
        )
    )
    return np.concatenate(hashes), np.concatenate(counts)
