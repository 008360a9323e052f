"""Sliding windows over the bytes or words of documents, grouped into runs.

A window's anchor is its n-gram with the minimum hash (winnowing; Schleimer et al., 2003). The anchor depends only on
the window's content, so identical windows have the same anchor at the same offset, and a window with a unique anchor
cannot be a duplicate. Adjacent windows usually share an anchor, and each such run is stored as one row.

Window status is tracked as marks: inclusive ranges of window starts (`first` to `last`) that are either duplicate
candidates or `cleared` as unique. Clearing unique windows, rather than confirming duplicates, avoids shuffling all
occurrences of a frequent window to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus
from cartlake.llm.batches import rolling_reduce, mix_bits, slice_batch, run_start_mask
from cartlake.llm.corpus import KEY
from cartlake.llm.tasks import map_batches

# Encodes texts as a flat array with one integer per byte or word, plus each text's offset into it.
SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_POSITION_BITS = 24
_WINDOWS_PER_BATCH = 1 << 15


def anchored_runs(
    docs: DataFrame, encoder: SymbolEncoder, window: int, ngram_size: int
) -> DataFrame:
    """Group all windows into runs from `first` to `last`, with their anchor's position (`anchor`) and hash (`gram`)."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (part for batch in batches for part in slice_batch(batch)):
            symbols, offsets = encoder(chunk["text"])
            run_batches = [
                _runs(
                    symbols[start : start + _WINDOWS_PER_BATCH + window - 1],
                    offsets - start,
                    window,
                    ngram_size,
                )
                for start in range(0, len(symbols) - window + 1, _WINDOWS_PER_BATCH)
            ]
            if run_batches:
                doc_indices, *columns = map(np.concatenate, zip(*run_batches))
                keys = chunk.select(KEY).take(doc_indices).columns
                yield pa.record_batch(
                    [*keys, *columns], [*KEY, "first", "last", "anchor", "gram"]
                )

    schema = "key_id long, key_text int, first int, last int, anchor int, gram long"
    return map_batches(corpus.keyed_texts(docs), find_runs, schema)


def _runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    hashes = mix_bits(
        rolling_reduce(
            symbols.astype(np.uint64),
            ngram_size,
            lambda left, right: mix_bits(left) + right,
        )
    )
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    packed_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (
        rolling_reduce(packed_keys, window - ngram_size + 1, np.minimum) & position_mask
    ).view(np.int64)

    # Also split runs where windows start or stop crossing a document boundary.
    is_first = run_start_mask(anchors)
    breaks = np.concatenate([offsets, offsets - window + 1])
    is_first[breaks[(breaks >= 0) & (breaks < len(anchors))]] = True
    first = np.flatnonzero(is_first)
    last = np.append(first[1:], len(anchors)) - 1
    doc_indices = np.searchsorted(offsets, first, "right") - 1
    in_bounds = last + window <= offsets[doc_indices + 1]
    doc_indices, first, last = doc_indices[in_bounds], first[in_bounds], last[in_bounds]
    positions = [
        (position - offsets[doc_indices]).astype(np.int32)
        for position in (first, last, anchors[first])
    ]
    return doc_indices, *positions, hashes[anchors[first]].view(np.int64)


def texts_with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return `KEY`, `text` and a `runs` array for each document with runs. Array size is bounded by text length."""
    runs_by_doc = runs.groupBy(*KEY).agg(
        F.collect_set(F.struct("first", "last", "anchor")).alias("runs")
    )
    joined = corpus.join_results(docs.select("doc_id", "text"), runs_by_doc, "inner")
    return joined.select(*corpus.key_columns(), "text", "runs")


def marks_by_document(candidates: DataFrame, cleared: DataFrame) -> DataFrame:
    """Aggregate candidate and cleared ranges into one `marks` array per document."""
    ranges = candidates.select(
        *KEY, "first", "last", F.lit(False).alias("cleared")
    ).unionByName(cleared.select(*KEY, "first", "last", F.lit(True).alias("cleared")))
    return ranges.groupBy(*KEY).agg(
        F.collect_set(F.struct("first", "last", "cleared")).alias("marks")
    )


def apply_marks(
    docs: DataFrame, marks: DataFrame, transform: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the struct fields of `transform(text, marks)` to `docs`. Documents without marks pass a null array."""
    marks_col = corpus.unique_column_name(docs, "marks")
    marked_docs = corpus.join_results(docs, marks.withColumnRenamed("marks", marks_col))
    return corpus.with_struct_fields(
        marked_docs, transform(corpus.text(), F.col(marks_col))
    ).drop(marks_col)


def flatten_ranges(
    doc_ranges: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-document `first`/`last` ranges to half-open ranges over the concatenated texts."""
    shift = np.repeat(offsets[:-1], doc_ranges.value_lengths().fill_null(0).to_numpy())
    ranges = doc_ranges.flatten()
    return (
        ranges.field("first").to_numpy() + shift,
        ranges.field("last").to_numpy() + shift + 1,
    )


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open ranges where `mask` is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def repeated_window_mask(
    marks: pa.Array, offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the symbols, across all texts, covered by a candidate window that was not cleared."""
    size, (starts, ends) = offsets[-1], flatten_ranges(marks, offsets)
    cleared = marks.flatten().field("cleared").to_numpy(False)
    is_repeat = ranges_to_mask(
        size, starts[~cleared], ends[~cleared]
    ) & ~ranges_to_mask(size, starts[cleared], ends[cleared])
    starts, ends = mask_to_ranges(is_repeat)
    return ranges_to_mask(size, starts, ends + window - 1)
