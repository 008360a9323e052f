"""Compact binary serialization for unsigned integer matrices that would be several times larger if stored as rows."""

from __future__ import annotations

import numpy as np
import zstandard

_HEADER_BYTES = 24


def pack(matrix: np.ndarray, width: int) -> bytes:
    """Losslessly compress a uint64 matrix. Values are narrowed to `width` bytes, and overflows are stored in full.

    Each byte plane is encoded separately, since the high-order bytes are mostly zero.
    """
    values, limit = matrix.ravel(), _max_value(width)
    planes = np.minimum(values, limit).view(np.uint8).reshape(-1, 8).T[:width]
    parts = [
        np.array([width, *matrix.shape], np.int64),
        *map(np.ascontiguousarray, planes),
        values[values >= limit],
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    (width, n_rows, n_cols), body = (
        data[:_HEADER_BYTES].view(np.int64).tolist(),
        data[_HEADER_BYTES:],
    )
    values = np.zeros(n_rows * n_cols, np.uint64)
    for byte_index, plane in enumerate(body[: width * len(values)].reshape(width, -1)):
        values.view(np.uint8)[byte_index::8] = plane
    values[values == _max_value(width)] = body[width * len(values) :].view(np.uint64)
    return values.reshape(n_rows, n_cols)


def _max_value(width: int) -> np.uint64:
    return np.uint64((1 << 8 * width) - 1)
