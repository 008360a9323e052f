"""Count the tokens in the most likely unigram segmentation (Kudo, 2018) without materialising them."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cartlake.llm import corpus
from cartlake.llm.batches import sizes_to_offsets, slice_batch, text_bytes
from cartlake.llm.tasks import arrow_array_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
# Longer pre-tokens gain little from prefix sharing, so they are scored individually.
TRIE_DEPTH = 64

_SPACE_MARK = "▁"
_TEXT_BYTES_PER_TRIE = 12 << 20
_CODE_POINTS = 0x110000
# The smallest code points encoded as one, two, three and four UTF-8 bytes.
_UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
_NO_PIECE = -1
# An out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their log-probabilities. With `byte_fallback`, an unknown character is one token per byte."""

    scores: dict[str, float]
    byte_fallback: bool

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> Vocabulary:
        """Build a vocabulary from a SentencePiece model.

        Unigram scores are used as is. BPE models have only ranks, which are converted to probabilities by Zipf's law.
        """
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = [model.get_score(i) for i in ids]
        if all(score.is_integer() for score in scores):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum()).tolist()
        pieces = (model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids)
        return cls(
            dict(zip(pieces, scores)), any(map(model.is_byte, range(len(model))))
        )


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth, each identified by its `parent` and `character`.

    `ended` holds the indices of the pre-tokens that end at this depth, and `terminal` holds their terminal nodes.
    """

    parent: np.ndarray
    character: np.ndarray
    ended: np.ndarray
    terminal: np.ndarray


def trie_levels(pretokens: pa.Array) -> Iterator[TrieLevel]:
    """Build a trie of the pre-tokens, yielding one level at a time. Node IDs are local to each level."""
    code_points = np.frombuffer(
        text_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(pretokens).to_numpy()
    starts = sizes_to_offsets(lengths)
    active = np.flatnonzero(lengths)
    node = np.zeros_like(active)
    for depth in range(lengths.max(initial=0)):
        edges, node = np.unique(
            node * _CODE_POINTS + code_points[starts[active] + depth],
            return_inverse=True,
        )
        is_terminal = lengths[active] == depth + 1
        yield TrieLevel(
            *np.divmod(edges, _CODE_POINTS), active[is_terminal], node[is_terminal]
        )
        active = active[~is_terminal]
        node = node[~is_terminal]


class Segmenter:
    """Counts the tokens in the Viterbi segmentation, breaking ties in favour of the shortest last piece.

    A forward score depends only on the prefix, so it is computed once per trie node and shared by all pre-tokens
    with that prefix. Each node also tracks the token count of its best path, which at a terminal node is the result
    for that pre-token.
    """

    def __init__(self, vocabulary: Vocabulary, trie_depth: int = TRIE_DEPTH):
        self._byte_fallback = vocabulary.byte_fallback
        self._trie_depth = trie_depth
        self._unknown = min(vocabulary.scores.values(), default=0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end]: -math.inf
            for piece in vocabulary.scores
            for end in range(1, len(piece))
        }
        self._prefixes |= vocabulary.scores
        # Each state is a prefix of a piece. This ordering keeps their incoming edges sorted for binary search.
        sorted_prefixes = sorted(
            self._prefixes, key=lambda prefix: (len(prefix), prefix)
        )
        state_ids = {
            prefix: state_id for state_id, prefix in enumerate(["", *sorted_prefixes])
        }
        edges = (
            state_ids[prefix[:-1]] * _CODE_POINTS + ord(prefix[-1])
            for prefix in sorted_prefixes
        )
        self._edges = np.array([-1, *edges, np.iinfo(np.int64).max])
        self._scores = np.array(
            [-math.inf, *map(self._prefixes.get, sorted_prefixes), -math.inf]
        )

    def counts(self, pretokens: pa.Array) -> np.ndarray:
        fits_trie = pc.utf8_length(pretokens).to_numpy() <= self._trie_depth
        counts = np.zeros(len(pretokens), np.int64)
        counts[fits_trie] = self._terminal_counts(pretokens.filter(fits_trie))
        counts[~fits_trie] = [
            self._count_alone(pretoken)
            for pretoken in pretokens.filter(~fits_trie).to_pylist()
        ]
        return counts

    def _terminal_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token with a Viterbi pass over the trie.

        `active` holds the partially matched pieces, shortest first. Each entry has three per-node arrays: the match
        state, and the score and token count at the start of the piece.
        """
        counts = np.zeros(len(pretokens), np.int64)
        score = np.zeros(1)
        n_tokens = np.zeros(1, np.int64)
        active = []
        for level in trie_levels(pretokens):
            candidates = [(np.zeros_like(n_tokens), score, n_tokens), *active]
            active = []
            score = score[level.parent] + self._unknown
            n_tokens = n_tokens[level.parent] + self._fallback_tokens(level.character)
            for candidate in candidates:
                state, prev_score, prev_count = (
                    values[level.parent] for values in candidate
                )
                state = self._advanced(state, level.character)
                path_score = prev_score + self._scores[state]
                score, n_tokens = np.maximum(path_score, score), np.where(
                    path_score > score, prev_count + 1, n_tokens
                )
                if (state != _NO_PIECE).any():
                    active.append((state, prev_score, prev_count))
            counts[level.ended] = n_tokens[level.terminal]
        return counts

    def _advanced(self, state: np.ndarray, character: np.ndarray) -> np.ndarray:
        active = np.flatnonzero(state != _NO_PIECE)
        next_state = np.full_like(state, _NO_PIECE)
        edges = state[active] * _CODE_POINTS + character[active]
        edge_indices = np.searchsorted(self._edges, edges)
        next_state[active] = np.where(
            self._edges[edge_indices] == edges, edge_indices, _NO_PIECE
        )
        return next_state

    def _fallback_tokens(self, character: np.ndarray) -> np.ndarray | int:
        return (
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, character, "right")
            if self._byte_fallback
            else 1
        )

    def _count_alone(self, pretoken: str) -> int:
        """Count the tokens in a single pre-token, using the same recurrence as `_terminal_counts`."""
        score, n_tokens, active = 0.0, 0, []
        for character in pretoken:
            candidates = [("", score, n_tokens), *active]
            active = []
            score = score + self._unknown
            n_tokens = n_tokens + (
                len(character.encode()) if self._byte_fallback else 1
            )
            for prefix, prev_score, prev_count in candidates:
                if (
                    piece_score := self._prefixes.get(prefix := prefix + character)
                ) is not None:
                    active.append((prefix, prev_score, prev_count))
                    if prev_score + piece_score > score:
                        score = prev_score + piece_score
                        n_tokens = prev_count + 1
        return n_tokens


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add `n_pretokens` and `n_tokens`, excluding BOS and EOS tokens. Requires no shuffle.

    `model_file` is a SentencePiece model on the driver and defaults to `DEFAULT_MODEL` in TOKENIZER_DIR. Text is
    normalised using the model's rules. A pre-token is a run of spaces plus the characters up to the next space.
    Null or empty texts have no tokens. See `cartlake.llm` for other edge cases.

    Each trie holds the distinct pre-tokens from several megabytes of text, so memory does not grow with the corpus.
    """
    model_path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model_path.read_bytes())

    @arrow_array_udf("n_pretokens long, n_tokens long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_broadcast.value)
        segmenter = Segmenter(Vocabulary.of(model))
        for texts in (
            part
            for batch in batches
            for part in slice_batch(batch, _TEXT_BYTES_PER_TRIE)
        ):
            normalised = (
                model.normalize(text.as_py()).replace(_SPACE_MARK, " ")
                for text in texts
            )
            pretokens, offsets = _pretokenize(pa.array(normalised, pa.large_string()))
            encoded = pretokens.dictionary_encode()
            token_offsets = sizes_to_offsets(
                segmenter.counts(encoded.dictionary)[encoded.indices.to_numpy()]
            )[offsets]
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), np.diff(token_offsets)], ["n_pretokens", "n_tokens"]
            )

    return corpus.with_struct_fields(docs, count_batch_tokens(corpus.text()))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens and each text's offset into it."""
    data, offsets = text_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, offsets)
