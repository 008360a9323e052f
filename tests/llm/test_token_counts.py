from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartlake.llm.token_counts import (
    DEFAULT_MODEL,
    Segmenter,
    Vocabulary,
    count_tokens,
    trie_levels,
)
from tests.llm.corpora import make_documents, edge_case_rows
from tests.support import assert_same_rows

TOY_VOCABULARY = Vocabulary(
    {"a": -2.1, "b": -2.53, "ab": -3.707, "ba": -5.9, "aab": -4.3001, "bbab": -3.00007},
    True,
)


def segmentations(text: str) -> list[tuple[float, int]]:
    """Return the score and token count of every segmentation of `text` under the toy vocabulary."""
    splits = [
        (score, text[len(piece) :])
        for piece, score in TOY_VOCABULARY.scores.items()
        if text.startswith(piece)
    ]
    return [
        (score + suffix_score, count + 1)
        for score, suffix in splits
        for suffix_score, count in segmentations(suffix)
    ] or [(0, 0)]


def viterbi_count(text: str, vocabulary: Vocabulary) -> int:
    """Count tokens by running Viterbi over the whole text, without pre-tokenization or a trie."""
    best = [(0.0, 0)]
    unknown_score = min(vocabulary.scores.values()) - 10
    for end in range(1, len(text) + 1):
        candidates = [
            (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
        ]
        for start in range(max(end - 16, 0), end):
            if text[start:end] in vocabulary.scores:
                candidates.append(
                    (
                        best[start][0] + vocabulary.scores[text[start:end]],
                        best[start][1] + 1,
                    )
                )
        best.append(max(candidates))
    return best[-1][1]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=10)), st.sampled_from([3, 1000]))
def test_segmenter_counts_match_highest_scoring_segmentation(words, trie_depth):
    counts = Segmenter(TOY_VOCABULARY, trie_depth).counts(pa.array(words, pa.string()))
    assert counts.tolist() == [max(segmentations(word))[1] for word in words]


def test_shared_prefixes_are_scored_once():
    words = pa.array(["abab", "abaa", "ab", "abab", "abé"])
    assert Segmenter(TOY_VOCABULARY).counts(words).tolist() == [2, 3, 1, 2, 3]
    assert sum(len(level.parent) for level in trie_levels(words)) == len(
        {"a", "ab", "aba", "abab", "abaa", "abé"}
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc\0\x7f\x80\u07ff\u0800\U00010000", max_size=12)), st.booleans()
)
def test_counts_match_with_and_without_trie_for_ties_and_unknown_characters(
    words, byte_fallback
):
    tied_vocab = Vocabulary({"a": -1, "b": -1, "ab": -2, "abc": -3}, byte_fallback)
    pretokens = pa.array(words, pa.string())
    assert (
        Segmenter(tied_vocab).counts(pretokens).tolist()
        == Segmenter(tied_vocab, trie_depth=0).counts(pretokens).tolist()
    )


def test_token_counts_match_full_text_viterbi(spark):
    model = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    vocabulary = Vocabulary.of(model)
    sentence = "The quick brown dog runs over the hill."
    rows = [
        (0, sentence),
        (1, "  two   spaces\r\n<s>▁mark "),
        (2, "x" * 500 + "yz" * 500),
        *edge_case_rows(),
    ]
    normalized_rows = [
        (doc_id, model.normalize(text or "").replace("▁", " ")) for doc_id, text in rows
    ]
    expected = [
        (i, len(re.findall(" +[^ ]*", text)), viterbi_count(text, vocabulary))
        for i, text in normalized_rows
    ]
    assert_same_rows(
        count_tokens(make_documents(spark, rows)).select(
            "doc_id", "n_pretokens", "n_tokens"
        ),
        expected,
    )
    assert expected[0][2] == len(model.encode(sentence))
