from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartlake.llm.batches import Words


def hashes(*texts: str) -> list[int]:
    return Words(pa.array(texts, pa.string())).hashes().tolist()


def test_word_hash_depends_on_every_byte_and_ignores_context():
    base_words = [char * size for char in "a\0" for size in range(1, 50)]
    variants = [
        "a" * i + char + "a" * (size - i)
        for char in "bé"
        for size in range(50)
        for i in range(size + 1)
    ]
    words = base_words + variants
    assert len(set(hashes(*words))) == len(words)
    assert (
        hashes(*words)
        == hashes(" \n".join(reversed(words)))[::-1]
        == [hashes(word)[0] for word in words]
    )


def test_hashes_of_similar_words_are_unique_and_uniformly_distributed():
    values = np.array(
        hashes(
            *(f"{stem}{n}" for stem in ("", "longer-stem-") for n in range(100_000))
        ),
        np.uint64,
    )
    assert len(np.unique(values)) == len(values)
    for byte_values in values.view(np.uint8).reshape(-1, 8).T:
        assert np.allclose(np.bincount(byte_values), len(values) / 256, rtol=0.2)


def test_texts_without_words_have_no_hashes():
    assert hashes() == hashes("", " \t") == []
