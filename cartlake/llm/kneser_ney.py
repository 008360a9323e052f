"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), trained and applied using joins.

The model is a sharded table of counts for every n-gram in the training text, with no pruning. Each block of
documents looks up its distinct n-grams in the shards and computes word probabilities from the returned counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, ngram_counts
from cartlake.llm.batches import sizes_to_offsets
from cartlake.llm.corpus import KEY
from cartlake.llm.ngram_counts import COUNT, FOLLOWERS, SHARD_WORDS, TOTAL, NgramCounts
from cartlake.llm.packing import pack, unpack
from cartlake.llm.tasks import map_batches
from cartlake.llm.word_codes import SMALL_CODE_BYTES, iter_blocks
from cartlake.operators.joins import union_all

ORDER = 3

# The join shuffles about three times the size of the input text, so the corpus is processed in sequential passes.
_MAX_PASSES = 10
_MIN_PASS_BYTES = 64 << 20


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. `discounts` has one row per n-gram length, with columns for counts of 0, 1, 2 and 3+.

    `word_total` is the sum of the unigram counts, and `unknown` is the probability of an out-of-vocabulary word.
    """

    discounts: np.ndarray
    word_total: int
    unknown: float

    def probabilities(
        self, counts: np.ndarray, columns: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the probability of the word at each of `positions`, given the output of `counts_by_position`."""
        count, total = counts[COUNT], counts[TOTAL]
        discounted = count - self.discounts[:, np.minimum(count, 3)]
        probability = (
            discounted[0, columns[0, positions]] / max(self.word_total, 1)
            + self.unknown
        )
        for level in range(1, len(columns)):
            contexts = columns[level - 1, positions - 1]
            # An unseen context backs off entirely to the lower order.
            backoff_mass = sum(
                map(np.multiply, self.discounts[level, 1:], counts[FOLLOWERS])
            ) + (total == 0)
            mass = (
                discounted[level, columns[level, positions]]
                + backoff_mass[contexts] * probability
            )
            probability = mass / np.maximum(total[contexts], 1)
        return probability


@dataclass(frozen=True)
class NgramModel:
    counts: NgramCounts
    smoothing: Smoothing


def train(
    texts: DataFrame, order: int = ORDER, shard_words: int = SHARD_WORDS
) -> NgramModel:
    """Train a model on every row's `text`. Words are split on ASCII whitespace and are not normalized.

    All unknown words share one vocabulary entry. With no training text, every probability is 1.
    `shard_words` controls the task size and does not affect scores.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    counts = ngram_counts.count_ngrams(texts, order, shard_words)
    sums = (
        counts.table.select("length", F.posexplode("spectrum"))
        .groupBy("length", "pos")
        .agg(F.sum("col"))
    )
    spectra = np.zeros((order, 6), np.int64)
    for length, pos, value in sums.collect():
        spectra[length - 1, pos] = value

    discounts = np.array(
        [_estimate_discounts(spectrum.tolist()) for spectrum in spectra]
    )
    total = int(spectra[0, 0])
    count_of_counts = spectra[0, 1:]
    backoff_weight = (
        discounts[0, [1, 2, 3, 3, 3]] @ count_of_counts / total if total else 1.0
    )
    return NgramModel(
        counts,
        Smoothing(discounts, total, backoff_weight / (count_of_counts.sum() + 1)),
    )


def log_likelihoods(
    docs: DataFrame, model: NgramModel, n_passes: int | None = None
) -> DataFrame:
    """Return `n_words` and the `log_likelihood` (natural log, including the end-of-text marker) for each `KEY`.

    Only one pass keeps shuffle files on disk at a time, but each pass scans `docs`. The default is up to ten passes;
    set `n_passes` to 1 if disk space is plentiful. The number of passes does not affect scores.
    """
    texts = corpus.keyed_texts(docs)
    if n_passes is None:
        total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 1
        n_passes = min(math.ceil(total_bytes / _MIN_PASS_BYTES), _MAX_PASSES)
    pass_id = F.pmod(F.xxhash64("key_id"), F.lit(n_passes))
    return union_all(
        [_score(texts.filter(pass_id == index), model) for index in range(n_passes)]
    )


def _estimate_discounts(n: list[int]) -> list[float]:
    """Estimate discounts from `n[k]`, the number of n-grams with count k. Fall back to k / 2 if data is too sparse."""
    scale = n[1] / max(n[1] + 2 * n[2], 1)
    estimates = {k: k - (k + 1) * scale * n[k + 1] / max(n[k], 1) for k in (1, 2, 3)}
    return [
        0.0,
        *(estimate if 0 < estimate < k else k / 2 for k, estimate in estimates.items()),
    ]


def _score(texts: DataFrame, model: NgramModel) -> DataFrame:
    order = model.counts.order
    codes = model.counts.codes
    smoothing = model.smoothing
    doc_cols = [*KEY, "n_words"]

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_blocks(batches):
            stream, n_words = codes.value.encode(rows["text"], order - 1)
            lists = (
                pa.ListArray.from_arrays([0, len(rows)], col)
                for col in (*rows.select(KEY).columns, n_words)
            )
            packed = pack(stream[None], SMALL_CODE_BYTES)
            yield pa.record_batch(
                [*lists, [len(stream)], [packed]], [*doc_cols, "size", "codes"]
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        documents = {name: block[name][0].values for name in doc_cols}
        stream = unpack(block["codes"][0].as_py())[0]
        n_words = documents["n_words"].to_numpy()
        counts, columns = ngram_counts.counts_by_position(stream, order, responses)
        log_probs = np.log(
            smoothing.probabilities(
                counts, columns, ngram_counts.target_positions(n_words, order)
            )
        )
        return pa.table(
            documents
            | {
                "log_likelihood": np.add.reduceat(
                    log_probs, sizes_to_offsets(n_words + 1)[:-1]
                )
            }
        )

    schema = "key_id array<long>, key_text array<int>, n_words array<long>, size long, codes binary"
    # The ID is materialized with its block before use, so a task retry cannot assign a block two different IDs.
    block_id = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 1)
    with corpus.temp_staging(texts.sparkSession) as stage:
        blocks = stage(
            map_batches(texts, encode_blocks, schema).withColumn("block", block_id),
            **corpus.PACKED_WRITE_OPTIONS,
        )
        cogrouped = blocks.groupBy("block").cogroup(
            ngram_counts.join_counts(blocks, model.counts).groupBy("block")
        )
        scores = cogrouped.applyInArrow(
            score_block,
            "key_id long, key_text int, n_words long, log_likelihood double",
        )
        return corpus.stage(
            scores.groupBy(*doc_cols).agg(
                F.min("log_likelihood").alias("log_likelihood")
            )
        )
