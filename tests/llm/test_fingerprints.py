from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartlake.llm import fingerprints
from cartlake.llm.fingerprints import (
    add_fingerprints,
    containment,
    jaccard_similarity,
    sketch,
)
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.support import create_df


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark):
    rows = [
        (0, generate_text(0, 500)),
        (1, generate_text(0, 500).upper().replace(" ", "\n ")),
        (2, "a b c d e " * 50),
        *edge_case_rows(),
    ]
    sketches_df = add_fingerprints(make_documents(spark, rows)).withColumns(
        {
            "all": sketch(F.col("text"), 1),
            "parsed": fingerprints.from_hex(F.col("fingerprint")),
        }
    )
    actual = sketches_df.collect()
    assert (
        len(actual) == len(rows)
        and len({row.fingerprint for row in actual if row.doc_id in (0, 1)}) == 1
    )
    for row in actual:
        words = (row.text or "").lower().encode().split()
        assert len(row.all) == len(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
        assert (
            row.sketch
            == row.parsed
            == ([value for value in row.all if value < 2**60] or row.all[:1])
        )


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    quote = generate_text(1, 900, "south")
    unrelated = generate_text(2, 900, "east")
    long_text = generate_text(3, 100_000)
    pairs = [
        (quote, f"{long_text} {quote}"),
        (f"{quote} {unrelated}", f"{long_text} {quote}"),
        (unrelated, long_text),
        ("", long_text),
        ("", None),
    ]
    part = sketch(F.col("part"))
    whole = sketch(F.col("whole"))
    scores_df = create_df(spark, "part string, whole string", pairs).select(
        containment(part, whole), jaccard_similarity(part, whole)
    )
    containment_scores, jaccard_scores = zip(*scores_df.collect())
    assert containment_scores == (1, pytest.approx(0.5, abs=0.1), 0, 0, 1)
    assert jaccard_scores == (
        pytest.approx(0.009, abs=0.003),
        pytest.approx(0.009, abs=0.003),
        0,
        0,
        1,
    )


@pytest.mark.parametrize("size", [7, 2000])
def test_merged_and_downsampled_sketches_match_direct_computation(spark, size):
    words = generate_text(4, size).split()
    full_text, head, tail = (
        F.lit(" ".join(part))
        for part in (words, words[: size // 3 + 4], words[size // 3 :])
    )
    merged = fingerprints.merge(sketch(head), sketch(tail))
    downsampled = fingerprints.downsample(sketch(full_text), 1 / 64)
    assert all(
        spark.range(1)
        .select(merged == sketch(full_text), downsampled == sketch(full_text, 1 / 64))
        .first()
    )
