"""Language identification with a string kernel (Ionescu et al., 2014) and Nystrom kernel ridge regression.

The kernel counts the byte n-grams of length 1 to 4 that two texts share, normalized so that identical texts score 1.
The regression is one-vs-rest, with one output per language, and is restricted to the span of a few landmark texts.
Its normal equations therefore have a fixed size and can be aggregated across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm import corpus
from cartlake.llm.batches import mix_bits, slice_batch, run_start_mask, text_bytes
from cartlake.llm.tasks import arrow_array_udf, map_batches

UNDETERMINED = "und"
LABELLED_PER_LANGUAGE = 2000
LANDMARKS = 384
RIDGE = 1e-2

# Floor for the score's denominator. Outputs sum to about 1 for a typical text, and exceed this for one known word.
_MIN_OUTPUT = 0.15
_MAX_NGRAM_LENGTH = 4
# Bounds the model size. A landmark is only a basis vector, so a sample of a long text's n-grams is enough.
_NGRAMS_PER_LANDMARK = 4096
# This byte never occurs in UTF-8. It pads n-grams at the end of a text and those below the maximum length.
_PAD = 0xFF
# Map digits, punctuation and whitespace to a space, since they carry no information about the language.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_BATCH_LIMITS = {"max_bytes": 1 << 17, "max_rows": 96}


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. `weights` has one row per landmark n-gram in sorted `grams` and one column per language.

    It is the precomputed product of the landmark features and coefficients, so scoring takes one matrix multiplication.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def train(
    labelled: DataFrame,
    per_language: int = LABELLED_PER_LANGUAGE,
    max_landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Train on at most `per_language` distinct, untruncated texts per `lang`.

    Rows with no `lang` or no letters are ignored. Landmarks are selected round-robin across languages,
    so `max_landmarks` must be at least the number of languages.
    """
    sample = corpus.stage(
        corpus.stratified_sample(
            labelled.filter(has_letter()), F.col("lang"), per_language
        )
    )
    languages = sorted(
        row.label for row in sample.select("label").distinct().take(max_landmarks + 1)
    )
    if len(languages) > max_landmarks:
        raise ValueError("there are more languages than landmarks")
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32))

    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    landmark_keys = (
        sample.select("label", "draw", rank.alias("turn"))
        .orderBy("turn", "label")
        .limit(max_landmarks)
    )
    landmarks = sample.join(F.broadcast(landmark_keys), ["label", "draw"]).select(
        "turn", "label", "text"
    )
    vocab, membership, scale = _landmark_features(landmarks)
    n_landmarks = len(scale)

    def iter_feature_chunks() -> Iterator[np.ndarray]:
        """Yield the landmarks' unit vectors in chunks of up to 10,000 n-grams."""
        for chunk in np.array_split(membership, len(vocab) // 10_000 + 1):
            yield np.unpackbits(chunk, axis=1, count=n_landmarks) * scale

    products = scale[:, None] * _compute_normal_equations(
        sample, languages, vocab, membership, n_landmarks
    )
    penalty = ridge * sum(chunk.T @ chunk for chunk in iter_feature_chunks())
    coefficients = np.linalg.lstsq(
        products[:, :n_landmarks] * scale + penalty,
        products[:, n_landmarks:],
        rcond=1e-10,
    )[0]
    weights = np.concatenate(
        [(chunk @ coefficients).astype(np.float32) for chunk in iter_feature_chunks()]
    )
    return LanguageModel(languages, vocab, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, that language's share of all positive regression outputs. Only `text` is read.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    A text unlike any known language (e.g. in another script) gets a low score. Ties are broken alphabetically.
    See `cartlake.llm` for other edge cases. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_array_udf("lang_pred string, score double")
    def predict(texts: pa.Array, letter_mask: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(letter_mask.to_numpy(False))
        if local_model.languages and len(rows):
            features = (
                _features(chunk, local_model.grams)
                for chunk in slice_batch(texts.filter(letter_mask), **_BATCH_LIMITS)
            )
            outputs = np.concatenate(
                [
                    vectors @ local_model.weights[indices]
                    for vectors, indices in features
                ]
            )
            positive = np.maximum(outputs, 0)
            best[rows] = outputs.argmax(axis=1)
            score[rows] = positive.max(axis=1) / np.maximum(
                positive.sum(axis=1), _MIN_OUTPUT
            )
        labels = pa.array(
            np.array([*local_model.languages, UNDETERMINED], object)[best], pa.string()
        )
        return pa.StructArray.from_arrays(
            [labels, score.round(6)], ["lang_pred", "score"]
        )

    return corpus.with_struct_fields(docs, predict(corpus.text(), has_letter()))


def has_letter() -> Column:
    return corpus.text().rlike(r"\p{L}")


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram) pairs as two arrays, with each n-gram's bytes padded to 32 bits.

    Only the longest n-grams need sorting. The shorter ones are their prefixes, so they are already in order.
    """
    lowered = pc.utf8_lower(texts).cast(pa.binary())
    data, offsets = text_bytes(
        pc.binary_join_element_wise(b" ", lowered, b" " + bytes([_PAD] * 3), b"")
    )
    longest_ngrams = np.ndarray(
        len(data) - 3, ">u4", _BYTE_NORMALIZATION_TABLE[data], strides=(1,)
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << np.uint64(32), np.diff(offsets)
    )
    pairs = np.sort((text_ids[:-3] | longest_ngrams)[data[:-3] != _PAD])
    pairs_by_length = []
    for padding in range(_MAX_NGRAM_LENGTH):
        pairs = pairs | np.uint64((1 << 8 * padding) - 1)
        pairs = pairs[run_start_mask(pairs)]
        pairs_by_length.append(
            pairs[(pairs >> np.uint64(8 * padding)).astype(np.uint8) != _PAD]
        )
    pairs = np.concatenate(pairs_by_length)
    return (pairs >> np.uint64(32)).view(np.int64), pairs.astype(np.uint32)


def _features(texts: pa.Array, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized presence vectors, restricted to the `vocab` n-grams in `texts`, and those n-grams' indices."""
    text_ids, ngrams = _distinct_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = np.searchsorted(vocab, distinct).clip(max=len(vocab) - 1)
    is_known = vocab[indices] == distinct
    # Out-of-vocabulary n-grams map to a dummy first column, which is dropped below.
    vectors = np.zeros((len(texts), is_known.sum() + 1))
    vectors[text_ids, (np.cumsum(is_known) * is_known)[encoded.indices.to_numpy()]] = 1
    return vectors[:, 1:] / np.sqrt(np.bincount(text_ids))[:, None], indices[is_known]


def _landmark_features(
    landmarks: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted n-gram vocabulary, a landmark membership bitmap per n-gram, and the landmarks' inverse norms."""
    blank_ngrams = [
        int.from_bytes((b" " * size).ljust(_MAX_NGRAM_LENGTH, bytes([_PAD])))
        for size in range(_MAX_NGRAM_LENGTH + 1)
    ]

    @arrow_array_udf("binary")
    def sample_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = (
            np.setdiff1d(_distinct_ngrams(text)[1], np.uint32(blank_ngrams))
            for text in slice_batch(texts, max_rows=1)
        )
        sampled = (
            ngrams[np.argsort(mix_bits(np.uint64(ngrams)))[:_NGRAMS_PER_LANDMARK]]
            for ngrams in ngram_sets
        )
        return pa.array([ngrams.tobytes() for ngrams in sampled], pa.binary())

    ngram_sets = [
        np.frombuffer(row[-1], np.uint32)
        for row in sorted(landmarks.withColumn("text", sample_ngrams("text")).collect())
    ]
    vocab = np.unique(np.concatenate(ngram_sets))
    membership = np.zeros((len(vocab), len(ngram_sets) // 8 + 1), np.uint8)
    for index, ngrams in enumerate(ngram_sets):
        membership[np.searchsorted(vocab, ngrams), index // 8] |= 128 >> index % 8
    return vocab, membership, np.array([len(ngrams) ** -0.5 for ngrams in ngram_sets])


def _compute_normal_equations(
    sample: DataFrame,
    languages: list[str],
    vocab: np.ndarray,
    membership: np.ndarray,
    n_landmarks: int,
) -> np.ndarray:
    """Return [K'K | K'Y] for the sample's kernel matrix K against the unscaled landmarks and its one-hot labels Y."""
    broadcast_features = sample.sparkSession.sparkContext.broadcast((vocab, membership))
    width = n_landmarks + len(languages)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, width))
        for rows in (
            chunk for batch in batches for chunk in slice_batch(batch, **_BATCH_LIMITS)
        ):
            vectors, indices = _features(rows["text"], broadcast_features.value[0])
            kernel = vectors @ np.unpackbits(
                broadcast_features.value[1][indices], axis=1, count=n_landmarks
            )
            labels = np.eye(len(languages))[
                pc.index_in(rows["label"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, labels])
        if total.any():
            yield pa.record_batch(
                [np.arange(n_landmarks), pa.array(list(total))], ["row", "values"]
            )

    entries = map_batches(
        sample, sum_products, "row long, values array<double>"
    ).select("row", F.posexplode("values"))
    sums = entries.groupBy("row", "pos").agg(F.sum("col").alias("value")).toArrow()
    products = np.zeros((n_landmarks, width))
    products[sums["row"].to_numpy(), sums["pos"].to_numpy()] = sums["value"].to_numpy()
    return products
