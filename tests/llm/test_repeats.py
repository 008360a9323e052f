from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from collections.abc import Sequence

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.llm import queries
from cartlake.llm.count_min import CountMinSketch
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.suffix_dedup import remove_repeats
from cartlake.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpora import make_documents, rows_with_duplicates
from tests.support import assert_same_rows, connect, read_table


def removal_masks(texts: list[Sequence], window: int) -> list[bytearray]:
    """Compute a mask for each text by brute force, with 1 at every position covered by a repeated window."""
    counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                mask[start : start + window] = b"\x01" * window
    return masks


def expected_byte_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            sum(mask),
            [match.span() for match in re.finditer(b"\x01+", mask)],
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
        )
        for (doc_id, _), text, mask in zip(rows, texts, removal_masks(texts, window))
    ]


def expected_word_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            " ".join(word for word, is_removed in zip(words, mask) if not is_removed),
        )
        for (doc_id, _), words, mask in zip(rows, texts, removal_masks(texts, window))
    ]


def collect_byte_dedup(df) -> list[tuple]:
    return [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
            bytes(r.kept),
        )
        for r in df.collect()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 7]), max_size=7).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_deep_shallow_sort_returns_sort_order_and_lcp_array(suffixes):
    order, lcp = deep_shallow_sort(suffixes, shallow_bytes=8)
    ordered = [suffixes[index] for index in order]
    assert sorted(order) == list(range(len(suffixes))) and ordered == sorted(suffixes)
    assert list(lcp) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])),
    ]


@pytest.mark.parametrize("capacity", [50_000, 3])
def test_byte_dedup_matches_brute_force_at_any_bucket_capacity(spark, capacity):
    rows = rows_with_duplicates()
    deduped_df = remove_repeats(make_documents(spark, rows), bucket_capacity=capacity)
    assert_same_rows(collect_byte_dedup(deduped_df), expected_byte_dedup(rows, 200))


@pytest.mark.parametrize(("window", "capacity"), [(13, 1000), (13, 2), (1, 2)])
def test_byte_dedup_matches_brute_force_on_binary_alphabet(spark, window, capacity):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(25)
    ]
    deduped_df = remove_repeats(make_documents(spark, rows), window, capacity)
    assert_same_rows(collect_byte_dedup(deduped_df), expected_byte_dedup(rows, window))


def test_byte_dedup_requires_full_window_within_one_document(spark):
    long_text, short_text, split_text = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    texts = [
        f"<{long_text}>",
        f"({long_text})",
        f"<{short_text[1:]}>",
        f"({short_text[1:]})",
        split_text,
        split_text[:100],
        split_text[100:],
    ]
    deduped_df = remove_repeats(
        make_documents(spark, enumerate(texts), partitions=1)
    ).orderBy("doc_id")
    assert [row.n_removed for row in deduped_df.collect()] == [200, 200, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("window", "counters_per_run"), [(35, 16), (35, 0.001), (3, 1)]
)
def test_word_dedup_matches_brute_force_at_any_sketch_size(
    spark, window, counters_per_run
):
    rows = rows_with_duplicates()
    deduped_df = remove_repeated_windows(
        make_documents(spark, rows), window, counters_per_run=counters_per_run
    )
    assert_same_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        expected_word_dedup(rows, window),
    )


def test_count_min_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).union(spark.range(100))
    sketch = CountMinSketch(width=16 * 20_000, depth=2)
    candidates_df = sketch.at_least(keys_df, "id", sketch.counters(keys_df, "id"), 2)
    true_positives, false_positives = candidates_df.select(
        F.count_if(F.col("id") < 100), F.count_if(F.col("id") >= 100)
    ).first()
    assert true_positives == 200 and 0 < false_positives < 200


def test_dedup_queries_return_sha256_of_retained_text(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    expected_byte_rows = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in expected_byte_dedup(rows, 200)
    ]
    expected_word_rows = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in expected_word_dedup(rows, 35)
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected_byte_rows)
    assert_same_rows(
        connect(data_dir).sql(queries.REPEATED_WORDS_SQL).fetchall(), expected_word_rows
    )


def test_repeated_words_query_matches_reference_sql(spark, sample_dir):
    expected = connect(sample_dir).sql(queries.REPEATED_WORDS_SQL).fetchall()
    assert_same_rows(queries.repeated_words(spark, sample_dir), expected)
