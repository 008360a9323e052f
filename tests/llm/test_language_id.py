from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from cartlake.llm import language_id, queries
from tests.llm.corpora import SYLLABLES, make_documents, edge_case_rows, generate_text
from tests.support import read_table


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    """Compute the kernel directly from n-gram sets. Space-only n-grams count toward the left norm but never match."""

    def ngrams(text: str) -> set[bytes]:
        data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b" "
        return {
            data[i : i + size]
            for size in range(1, 5)
            for i in range(len(data) - size + 1)
        }

    right_ngrams = [
        {ngram for ngram in ngrams(text) if ngram.strip()} for text in right
    ]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in map(ngrams, left)
        ]
    )


def test_scores_match_reference_kernel_ridge_regression(spark):
    languages = sorted(SYLLABLES)
    train_rows = [
        (seed, generate_text(seed, 12, lang), lang)
        for lang in languages
        for seed in range(8)
    ]
    test_texts = [
        f"{generate_text(seed, 9, 'north')}, 12 {generate_text(seed, seed - 20, 'south').upper()}!"
        for seed in range(20, 40)
    ]
    model = language_id.train(make_documents(spark, train_rows), ridge=0.3)
    actual = (
        language_id.identify_language(
            make_documents(spark, enumerate(test_texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )

    train_texts = [row[1] for row in train_rows]
    labels = np.eye(3)[[languages.index(row[2]) for row in train_rows]]
    kernel = reference_kernel(train_texts, train_texts)
    regularizer = kernel / np.diag(kernel)[:, None]
    scores = (
        reference_kernel(test_texts, train_texts)
        @ np.linalg.solve(kernel.T @ kernel + 0.3 * regularizer, kernel.T @ labels)
    ).clip(0)
    assert [row.lang_pred for row in actual] == [
        languages[i] for i in scores.argmax(axis=1)
    ]
    assert [row.score for row in actual] == pytest.approx(
        scores.max(axis=1) / scores.sum(axis=1), abs=1e-4
    )


def test_identify_language_handles_edge_cases(spark):
    train_rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    model = language_id.train(
        make_documents(
            spark,
            [*train_rows, (1, None, "void"), (2, "42", "void"), *edge_case_rows()],
        ),
        20,
        12,
    )
    assert model.languages == sorted(SYLLABLES)
    digit_prefixed_text = f"{'1 ' * 100_000}{generate_text(77, 50, 'east')}"
    rows = [
        *edge_case_rows(),
        (1, "12 + 3 = 😀"),
        (2, "漢字"),
        (3, digit_prefixed_text, "north"),
    ]
    actual = language_id.identify_language(make_documents(spark, rows), model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == len(rows) and {
        predictions[doc_id] for doc_id in (1, 9001, 9002, 9003)
    } == {("und", 0)}
    assert (
        predictions[2][1] < 0.25
        and predictions[3][0] == "east"
        and predictions[9006][0] == "north"
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    actual = queries.predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in actual
    )
    assert len(actual) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )
