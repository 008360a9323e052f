"""Array helpers for the Arrow batches that tasks receive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Working arrays take tens of bytes per byte of text; at this size they stay in the processor's cache.
SLICE_BYTES = 1 << 20
# Words up to this length are hashed together, in one pass for every eight bytes. Longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32


def slice_batch(
    rows: Rows, max_bytes: int = SLICE_BYTES, max_rows: int = 10_000
) -> Iterator[Rows]:
    """Texts, or rows with a `text`, in consecutive parts. A text above `max_bytes` is a part of its own."""
    sizes = pc.binary_length(
        rows if isinstance(rows, pa.Array) else rows["text"]
    ).to_numpy()
    borders, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(borders, borders[start] + max_bytes, "right"))
            - 1
            - start
        )
        count = min(max(fitting, 1), max_rows)
        yield rows.slice(start, count)
        start += count


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 30_000
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key` so that no key spans two. Groups must be of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group and sum(map(len, held)) + last_group >= min_rows:
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held, batch = [], batch.slice(last_group)
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from their predecessor."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the texts' offsets in them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, in which the high bits depend on all input bits."""
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def avalanche(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix in which every bit depends on all input bits: SplitMix64's finalizer (Steele et al., 2014)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine each `width` consecutive values in log(width) passes. The combined parts may overlap."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:])
        covered = covered + shift
    return values


class Words:
    """The words of some texts, end to end. A word is a run of anything but ASCII white space."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        self.values = parts.flatten().filter(is_word)
        self.offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        data, offsets = text_bytes(self.values)
        eights = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        starts, sizes = offsets[:-1], np.diff(offsets)
        hashes, rows = mix_bits(sizes.view(np.uint64)), slice(None)
        for done in range(0, _SHORT_WORD_BYTES, 8):
            foreign_bits = (8 * np.maximum(done + 8 - sizes[rows], 0)).view(np.uint64)
            hashes[rows] = avalanche(
                hashes[rows] ^ (eights[starts[rows] + done] << foreign_bits)
            )
            rows = np.flatnonzero(sizes > done + 8)
        hashes[rows] = [
            xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
            for row in rows
        ]
        return hashes

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """For each non-empty range of words, their UTF-8 bytes joined by one space."""
        data, offsets = text_bytes(
            pc.binary_join_element_wise(self.values.cast(pa.string()), "", " ")
        )
        joined = data.tobytes()
        return (
            joined[start:end]
            for start, end in zip(offsets[starts].data, (offsets[ends] - 1).data)
        )
