"""Build subword lattices and sum over all segmentations of a word with the forward algorithm."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from switchboard.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    utf8_bytes,
)

_WORD_START = " "
# With longer pieces, ratios of forward probabilities could overflow or underflow a double.
_MAX_PIECE_BYTES = 40
# The forward algorithm takes one step per byte, so longer words are scored in segments of this size.
_MAX_SEGMENT_BYTES = 1024
_BATCH_BYTES = 1 << 18


def read_pieces(model_file: str) -> list[bytes]:
    """Return the pieces of a SentencePiece vocabulary that can occur in a lowercase word, plus all single bytes."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([value]) for value in range(256)}
    for piece in vocabulary.id_to_piece(list(range(len(vocabulary)))):
        if piece == piece.lower() and all(
            unicodedata.category(c)[0] in "LM" for c in piece.removeprefix("▁")
        ):
            pieces.add(piece.replace("▁", _WORD_START).encode())
    return sorted(piece for piece in pieces if len(piece) <= _MAX_PIECE_BYTES)


def build_trie_arcs(pieces: Sequence[bytes]) -> np.ndarray:
    """Return trie transitions as (state, byte, next state) rows. State 0 is the root, and state n + 1 accepts piece n."""
    states = {b"": 0} | {piece: piece_id + 1 for piece_id, piece in enumerate(pieces)}
    for piece in pieces:
        for length in range(1, len(piece)):
            states.setdefault(piece[:length], len(states))
    return np.array(
        [
            (states[prefix[:-1]], prefix[-1], state)
            for prefix, state in states.items()
            if prefix
        ],
        np.int32,
    )


class Lattice:
    """A lattice over a batch of byte segments, where each piece occurrence is an edge between two positions.

    Edges are sorted by end offset within their segment, so each step is vectorised across all segments.
    """

    def __init__(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        pieces: np.ndarray,
        segment_sizes: np.ndarray,
    ):
        segment_ids = np.repeat(np.arange(len(segment_sizes)), segment_sizes)[starts]
        end_offsets = starts + lengths - sizes_to_offsets(segment_sizes)[segment_ids]
        valid_edges = np.flatnonzero(end_offsets <= segment_sizes[segment_ids])
        order = valid_edges[
            np.argsort(end_offsets[valid_edges].astype(np.uint16), kind="stable")
        ]
        self._stretch = segment_ids[order]
        self._piece = pieces[order]
        self._source = (starts + segment_ids)[order]
        self._steps = [
            slice(*pair)
            for pair in pairwise(sizes_to_offsets(np.bincount(end_offsets[order])[1:]))
        ]
        # A segment of n bytes has n + 1 positions.
        self._sizes = segment_sizes
        self._origin = sizes_to_offsets(segment_sizes + 1)[:-1]

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the forward log probability of each position, summed over all segmentations that end there."""
        alpha = np.zeros(self._sizes.sum() + len(self._sizes))
        weights = log_probabilities[self._piece]
        for end_offset, step in enumerate(self._steps, 1):
            segment_ids = self._stretch[step]
            active_segments = np.flatnonzero(self._sizes >= end_offset)
            scaled_probs = np.exp(
                alpha[self._source[step]]
                + weights[step]
                - alpha[self._origin[segment_ids] + end_offset - 1]
            )
            target = self._origin[active_segments] + end_offset
            alpha[target] = alpha[target - 1] + np.log(
                np.bincount(segment_ids, scaled_probs)[active_segments]
            )
        return alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probabilities)[self._origin + self._sizes]

    def expected_counts(
        self, log_probabilities: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count by propagating ``occurrences`` backward from the end of each segment."""
        alpha = self._forward(log_probabilities)
        node_counts = np.zeros(len(alpha))
        edge_counts = np.empty(len(self._piece))
        node_counts[self._origin + self._sizes] = occurrences
        for end_offset, step in reversed(list(enumerate(self._steps, 1))):
            source = self._source[step]
            target = self._origin[self._stretch[step]] + end_offset
            edge_counts[step] = node_counts[target] * np.exp(
                alpha[source] + log_probabilities[self._piece[step]] - alpha[target]
            )
            node_counts[source] += edge_counts[step]
        return np.bincount(self._piece, edge_counts, len(log_probabilities))


class Segmenter:
    """Finds pieces in words with a vectorised traversal of the vocabulary trie from every byte offset."""

    def __init__(self, arcs: np.ndarray, pieces: int):
        self._pieces = pieces
        self._next = np.zeros((len(arcs) + 1, 256), np.min_scalar_type(len(arcs)))
        self._next[arcs[:, 0], arcs[:, 1]] = arcs[:, 2]

    def lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Lattice]]:
        """Yield (word index of each segment, lattice) for size-bounded batches that together cover all words."""
        separator = pa.scalar("", words.type)
        prefix = pa.scalar(_WORD_START, words.type)
        data, word_offsets = utf8_bytes(
            pc.binary_join_element_wise(prefix, words, separator)
        )
        segment_counts = -(-np.diff(word_offsets) // _MAX_SEGMENT_BYTES)
        word_ids = np.repeat(np.arange(len(words)), segment_counts)
        offsets = np.append(
            word_offsets[word_ids]
            + concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * _MAX_SEGMENT_BYTES,
            len(data),
        )
        segment_sizes = np.diff(offsets)
        for batch in slice_by_size(segment_sizes, _BATCH_BYTES):
            yield word_ids[batch], Lattice(
                *self._occurrences(data[offsets[batch.start] : offsets[batch.stop]]),
                segment_sizes[batch],
            )

    def _occurrences(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Return the start offsets, lengths and IDs of all pieces in ``data``. Pieces never cross a word boundary."""
        starts = np.arange(len(data))
        matches_by_length = []
        data = np.append(data, np.uint8(ord(_WORD_START)))
        states = np.zeros(len(starts), np.intp)
        while len(starts):
            states = self._next[states, data[starts + len(matches_by_length)]].astype(
                np.intp
            )
            active = np.flatnonzero(states)
            starts, states = starts[active], states[active]
            accepted = np.flatnonzero(states <= self._pieces)
            matches_by_length.append(
                (
                    starts[accepted],
                    np.full(len(accepted), len(matches_by_length) + 1),
                    states[accepted] - 1,
                )
            )
        return map(np.concatenate, zip(*matches_by_length, strict=True))
