from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from cartlake.llm.packing import pack, unpack

BYTE_BOUNDARIES = [
    (1 << bits) + offset for bits in range(8, 64, 8) for offset in (-2, -1, 0)
]
UINT64_VALUES = st.integers(0, 2**64 - 1) | st.sampled_from(BYTE_BOUNDARIES)


@given(
    arrays(
        np.uint64,
        array_shapes(min_dims=2, max_dims=2, min_side=0),
        elements=UINT64_VALUES,
    ),
    st.integers(1, 8),
)
def test_pack_unpack_round_trips_at_any_width(matrix, width):
    assert np.array_equal(unpack(pack(matrix, width)), matrix)
