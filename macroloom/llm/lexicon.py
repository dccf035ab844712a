"""Fuzzy lookup of words in a lexicon.

Each word is a Levenshtein automaton, stored as one bit vector per edit count (Wu and Manber 1992). The automata of a
batch of words traverse the lexicon's trie together, and a word is pruned from a branch once it has no active states.
A term ending in ``*`` is a stem that matches its inflected forms: the automaton only has to accept a prefix of the word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

from macroloom.llm.words import to_code_points, group_indices, positions_within_groups

MAX_EDITS = 2
SUFFIX_WILDCARD = "*"
MAX_SUFFIX_LENGTH = 4
# An automaton needs one bit per character of its word, plus one, and must fit in 64 bits.
MAX_TERM_LENGTH = 62 - MAX_EDITS - MAX_SUFFIX_LENGTH
# Maximum size (alphabet size x words) of the character mask matrix for one batch.
_MASK_CELLS = 1 << 22


@dataclass
class _TrieNode:
    """A trie node. ``reach`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    reach: int = 0


class Lexicon:
    """A list of terms, each with the maximum Levenshtein distance at which a word matches it.

    A stem's ``*`` matches the last 1 to ``MAX_SUFFIX_LENGTH`` characters of a word without counting as an edit.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        stripped_terms = [term.removesuffix(SUFFIX_WILDCARD) for term in terms]
        if (
            any(not 0 < len(term) <= MAX_TERM_LENGTH for term in stripped_terms)
            or max(max_edits, default=0) > MAX_EDITS
        ):
            raise ValueError(
                f"Terms need 1 to {MAX_TERM_LENGTH} characters, and may allow {MAX_EDITS} edits at most."
            )
        self._terms = stripped_terms
        self._max_edits = list(max_edits)
        self._is_stem = [term.endswith(SUFFIX_WILDCARD) for term in terms]
        self._letters = {
            char: row for row, char in enumerate(sorted(set("".join(stripped_terms))))
        }

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return an array with one column per match and three rows: word index, term index and edit distance."""
        entries = zip(self._terms, self._max_edits, self._is_stem)
        max_word_length = max(
            (
                len(term) + edits + is_stem * MAX_SUFFIX_LENGTH
                for term, edits, is_stem in entries
            ),
            default=0,
        )
        eligible_indices = np.flatnonzero(
            [0 < len(word) <= max_word_length for word in words]
        )
        batch_size = _MASK_CELLS // (len(self._letters) + 1)
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(eligible_indices), batch_size):
            batch_indices = eligible_indices[start : start + batch_size]
            for matched, term_idx, edits in self._walk(
                [words[word_idx] for word_idx in batch_indices.tolist()]
            ):
                results.append(
                    np.stack(
                        [batch_indices[matched], np.full(len(matched), term_idx), edits]
                    )
                )
        return np.concatenate(results, axis=1)

    @cached_property
    def _root(self) -> _TrieNode:
        root = _TrieNode(reach=max(self._max_edits))
        for term_idx, (term, edits) in enumerate(zip(self._terms, self._max_edits)):
            node = root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.reach = max(node.reach, edits)
            node.terms.append(term_idx)
        return root

    def _walk(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Traverse the trie depth-first, yielding matched word indices, the term index and edit distances.

        Bit ``i`` of ``states[d]`` is set if a word's first ``i`` characters are within ``d`` edits of the trie path.
        """
        char_masks, full_word_masks = self._masks(words)
        stem_masks = sum(
            full_word_masks >> suffix_length
            for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1)
        )
        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint64)
            for edits in range(self._root.reach + 1)
        ]
        stack = [
            (char, child, np.arange(len(words)), initial_states)
            for char, child in self._root.children.items()
        ]
        while stack:
            char, node, word_indices, states = stack.pop()
            states = _advance_states(
                states[: node.reach + 1],
                char_masks[self._letters[char]].take(word_indices),
            )
            active = np.flatnonzero(states[-1])
            if not len(active):
                continue
            if len(active) < len(word_indices):
                word_indices, states = word_indices.take(active), [
                    state.take(active) for state in states
                ]
            for term_idx in node.terms:
                accept_masks = (
                    stem_masks if self._is_stem[term_idx] else full_word_masks
                )
                is_match = (
                    np.stack(states[: self._max_edits[term_idx] + 1])
                    & accept_masks[word_indices]
                ) > 0
                yield word_indices[is_match[-1]], term_idx, is_match.argmax(axis=0)[
                    is_match[-1]
                ]
            stack += [
                (char, child, word_indices, states)
                for char, child in node.children.items()
            ]

    def _masks(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bitmasks of each lexicon character's positions in each word, and each word's accepting-state bit."""
        code_points, lengths = to_code_points(words)
        alphabet, _ = to_code_points(list(self._letters))
        in_alphabet = np.isin(code_points, alphabet)
        flat_indices = (
            np.searchsorted(alphabet, code_points[in_alphabet]) * len(words)
            + group_indices(lengths)[in_alphabet]
        )
        masks = np.zeros((len(alphabet), len(words)), np.uint64)
        np.add.at(
            masks.ravel(),
            flat_indices,
            (2 << positions_within_groups(lengths)[in_alphabet]).view(np.uint64),
        )
        return masks, (1 << lengths).view(np.uint64)


def _advance_states(states: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one term character, applying match, deletion, substitution and insertion transitions."""
    next_states = [states[0] << 1 & mask]
    for fewer_edits_state, state in zip(states, states[1:]):
        next_states.append(
            state << 1 & mask
            | fewer_edits_state
            | (fewer_edits_state | next_states[-1]) << 1
        )
    return next_states
