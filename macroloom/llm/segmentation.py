"""Unigram language models that marginalise over all segmentations of a word into vocabulary pieces (Kudo 2018)."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from macroloom.llm.words import to_utf8_bytes, group_indices, positions_within_groups

# The probability of a word of up to this many bytes does not underflow a double. Longer words are computed in log
# space, which gives the same result but is slower.
SHORT_WORD_BYTES = 36

# A batch of edges as (source nodes, target nodes, piece IDs). No two edges in a batch share a source or a target.
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte strings. ``steps[n]`` encodes the transition into node ``n + 1`` as ``parent * 256 + byte``."""

    n_pieces: int
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> Vocabulary:
        """Build the trie, assigning piece IDs in order. Missing single bytes are added so any text can be segmented."""
        pieces = [
            piece
            for piece in dict.fromkeys(
                [*pieces, *(bytes([byte]) for byte in range(256))]
            )
            if piece
        ]
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(children) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        return cls(len(pieces), np.array(list(children)), piece_at)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has one Base64-encoded piece and its rank per line."""
        return cls.of(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte, or 0 if there is none."""
        return self._step_index.get_indexer(nodes * 256 + next_bytes) + 1

    def byte_uses(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the expected count of each byte value in a piece sampled from each column of ``probabilities``."""
        counts = np.zeros((256, probabilities.shape[1]))
        nodes = np.flatnonzero(self.piece_at >= 0)
        pieces = self.piece_at[nodes]
        while len(nodes):
            nodes, last_bytes = np.divmod(self.steps[nodes - 1], 256)
            np.add.at(counts, last_bytes, probabilities[pieces])
            nodes, pieces = nodes[nodes > 0], pieces[nodes > 0]
        return counts

    @cached_property
    def _step_index(self) -> pd.Index:
        return pd.Index(self.steps)


class Lattice:
    """A segmentation lattice over a list of words. Nodes are byte boundaries and edges are matching pieces."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        is_short = pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES
        solver_classes = (
            (is_short, _LinearSpaceForwardBackward),
            (~is_short, _LogSpaceForwardBackward),
        )
        self._n_words = len(words)
        self._parts = [
            (mask, solver_cls(vocabulary, words.filter(mask)))
            for mask, solver_cls in solver_classes
            if mask.any()
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece ``probabilities``."""
        log_probs = np.zeros((self._n_words, probabilities.shape[1]))
        for mask, solver in self._parts:
            log_probs[mask] = solver.log_likelihoods(probabilities)
        return log_probs

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under each model, given that model's word counts."""
        counts = np.zeros_like(probabilities)
        for mask, solver in self._parts:
            for pieces, edge_counts in solver.expected_uses(
                probabilities, word_counts[mask]
            ):
                np.add.at(counts, pieces, edge_counts)
        return counts


class _LinearSpaceForwardBackward:
    """The forward-backward algorithm in linear probability space."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._first, self._last, self._edges = _find_edges(vocabulary, words)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return np.log(self._forward(probabilities)[self._last])

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple]:
        forward = self._forward(probabilities)
        backward = np.zeros_like(forward)
        backward[self._last] = word_counts / forward[self._last]
        for source, target, piece in reversed(self._edges):
            edge_backward = probabilities[piece] * backward[target]
            backward[source] += edge_backward
            yield piece, forward[source] * edge_backward

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the probability of the word prefix ending at each lattice node."""
        forward = np.zeros((self._last[-1] + 1, probabilities.shape[1]))
        forward[self._first] = 1
        for source, target, piece in self._edges:
            forward[target] += forward.take(source, axis=0) * probabilities.take(
                piece, axis=0
            )
        return forward


class _LogSpaceForwardBackward:
    """The forward-backward algorithm in log space, which avoids underflow for words of any length."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._first, self._last, edge_batches = _find_edges(vocabulary, words)
        self._word = group_indices(self._last - self._first + 1)
        source, target, piece = map(np.concatenate, zip(*edge_batches))
        start_and_length = np.stack(
            [source - self._first[self._word[source]], target - source]
        )
        order = np.lexsort(start_and_length[::-1])
        self._edges = np.stack([source, target, piece])[:, order]
        self._cuts = [
            0,
            *(
                np.flatnonzero(np.diff(start_and_length[:, order]).any(axis=0)) + 1
            ).tolist(),
            len(order),
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return self._forward(np.log(probabilities))[self._last]

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple]:
        log_probs = np.log(probabilities)
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        backward[self._last] = -forward[self._last]
        for stop, start in pairwise(reversed(self._cuts)):
            source, target, piece = self._edges[:, start:stop]
            edge_backward = log_probs[piece] + backward[target]
            backward[source] = np.logaddexp(backward[source], edge_backward)
            yield piece, word_counts[self._word[source]] * np.exp(
                forward[source] + edge_backward
            )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((len(self._word), log_probs.shape[1]), -np.inf)
        forward[self._first] = 0
        for start, stop in pairwise(self._cuts):
            source, target, piece = self._edges[:, start:stop]
            forward[target] = np.logaddexp(
                forward[target], forward[source] + log_probs[piece]
            )
        return forward


def _find_edges(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, list[_Edges]]:
    """Return each word's first and last lattice node, and the edge batches. Short words' edges are ordered by start.

    Long words are split into chunks that are searched simultaneously, and a piece may cross a chunk boundary.
    """
    data, sizes = to_utf8_bytes(words)
    ends = np.cumsum(sizes)
    n_chunks = -(-sizes // SHORT_WORD_BYTES)
    word_idx = group_indices(n_chunks)
    remaining_bytes = sizes[word_idx] - SHORT_WORD_BYTES * positions_within_groups(
        n_chunks
    )
    offsets = ends[word_idx] - remaining_bytes
    edges = []
    for start in range(min(SHORT_WORD_BYTES, sizes.max())):
        active = np.flatnonzero(remaining_bytes > start)
        trie_nodes = np.zeros(len(active), np.int64)
        stop = start
        while len(active):
            trie_nodes = vocabulary.descend(trie_nodes, data[offsets[active] + stop])
            stop = stop + 1
            pieces = vocabulary.piece_at[trie_nodes]
            matched = active[pieces >= 0]
            # A word of n bytes has n + 1 lattice nodes.
            node_offsets = offsets[matched] + word_idx[matched]
            edges.append(
                (node_offsets + start, node_offsets + stop, pieces[pieces >= 0])
            )
            can_extend = (trie_nodes > 0) & (remaining_bytes[active] > stop)
            active = active[can_extend]
            trie_nodes = trie_nodes[can_extend]
    last_nodes = ends + np.arange(len(sizes))
    return last_nodes - sizes, last_nodes, edges
