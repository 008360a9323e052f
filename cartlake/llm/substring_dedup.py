"""Remove repeated word windows, using a count-min sketch as a prefilter before exact grouping.

1. The sketch keys each window by its anchor n-gram (see `windows`). Identical windows map to the same counters, so
   counts are never underestimated. The windows in a run are distinct and share a single increment, which reduces
   the sketch to about a twelfth of the size.
2. Windows with an estimated count of at least two are grouped by the 128-bit digest of their words. Singleton
   groups are false positives from the sketch and are cleared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, windows
from cartlake.llm.batches import Words, sizes_to_offsets, slice_batch
from cartlake.llm.corpus import KEY
from cartlake.llm.count_min import CountMinSketch
from cartlake.llm.tasks import arrow_array_udf, map_batches

WINDOW_WORDS = 35


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    sketch_depth: int = 2,
    counters_per_run: float = 16,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    Adds `n_words`, `n_removed` and `kept_text` (the remaining words joined by single spaces). Words are split on
    ASCII whitespace and compared without normalisation. All occurrences are removed, including repeats within a
    document. Null, empty or shorter texts lose no words; duplicate rows of at least `window` words lose all of
    them. See `cartlake.llm` for other edge cases.

    The sketch is sized from the corpus. Its dimensions affect the number of false positives, never the result.
    """
    with corpus.temp_staging(docs.sparkSession) as stage:
        runs = stage(
            windows.anchored_runs(docs, _word_hashes, window, math.ceil(window / 3))
        )
        sketch = CountMinSketch(
            max(1, math.ceil(counters_per_run * runs.count())), sketch_depth
        )
        counters = stage(sketch.counters(runs, "gram").filter("count > 1"))
        candidates = stage(sketch.at_least(runs, "gram", counters, 2).drop("gram"))

        digests = _window_digests(
            stage(windows.texts_with_runs(docs, candidates)), window
        )
        digest_counts = digests.groupBy("high", "low").agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in (*KEY, "first")),
        )
        false_positives = digest_counts.filter("copies = 1").withColumn(
            "last", F.col("first")
        )
        marks = corpus.stage(windows.marks_by_document(candidates, false_positives))
    return windows.apply_marks(
        docs, marks, lambda text, marks: _remove_repeated_words(text, marks, window)
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hashes(), words.offsets


def _window_digests(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per window in the texts' runs, with its start position and both 64-bit halves of its digest."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (part for batch in batches for part in slice_batch(batch)):
            words = Words(chunk["text"])
            starts = np.flatnonzero(
                windows.ranges_to_mask(
                    words.offsets[-1],
                    *windows.flatten_ranges(chunk["runs"], words.offsets),
                )
            )
            digests = np.fromiter(
                map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window)),
                "S16",
            )
            high, low = digests.view(np.int64).reshape(-1, 2).T.copy()
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            first = (starts - words.offsets[doc_indices]).astype(np.int32)
            keys = chunk.select(KEY).take(doc_indices).columns
            yield pa.record_batch(
                [*keys, first, high, low], [*KEY, "first", "high", "low"]
            )

    return map_batches(
        texts, hash_windows, "key_id long, key_text int, first int, high long, low long"
    )


def _remove_repeated_words(text: Column, marks: Column, window: int) -> Column:
    @arrow_array_udf("n_words long, n_removed long, kept_text string")
    def remove_words(texts: pa.Array, marks: pa.Array) -> pa.Array:
        words = Words(texts)
        keep_mask = ~windows.repeated_window_mask(marks, words.offsets, window)
        offsets = sizes_to_offsets(keep_mask)[words.offsets]
        kept_words = pa.ListArray.from_arrays(
            offsets.astype(np.int32), words.values.filter(keep_mask).cast(pa.string())
        )
        fields = [
            words.counts,
            words.counts - np.diff(offsets),
            pc.binary_join(kept_words, " "),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])

    return remove_words(text, marks)
