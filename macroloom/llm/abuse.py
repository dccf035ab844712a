"""Detect abusive terms in text and distinguish abusive use from quotation or mention."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macroloom.llm.lexicon import Lexicon
from macroloom.llm.logistic import sigmoid
from macroloom.llm.words import TokenizedTexts, to_python_list

# Context cues in English, German, French and Spanish: second-person words, and words that report or discuss speech.
SECOND_PERSON_WORDS = (
    "you your yourself du dich dir dein deine tu toi ton vous tú eres usted".split()
)
MENTION_WORDS = (
    "said says wrote called calling quote quoted word words term phrase insult slur means "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término"
).split()

_OPENING_QUOTE_PATTERN = r"""^[(\[]*["'“‘„«]+[^\s.,;:!?)\]]|^[“„«]$"""
_CLOSING_QUOTE_PATTERN = r"""[^\s(\[]["'”’“»]+[.,;:!?)\]]*$|^[”»][.,;:!?]*$"""
# These characters can mask a letter inside a word, as in "st*pid"; all other punctuation is a word separator.
_OBFUSCATION_CHARS = "*@$!#"


@dataclass(frozen=True)
class AbusiveTerm:
    """An abusive word or stem. ``strengths[n]`` is the confidence (0 to 1) at edit distance ``n``; larger ones don't match."""

    word: str
    strengths: tuple[float, ...]


@dataclass(frozen=True)
class ContextWeights:
    """The base log odds that a term is used abusively, and the weight of each context cue within ``window`` words."""

    window: int = 6
    base: float = 2.0
    in_quotes: float = -3.5
    mention: float = -2.0
    address: float = 1.0


class TermMatches(NamedTuple):
    """Parallel arrays with one entry for each word that matches a term, in text order."""

    text: np.ndarray
    position: np.ndarray
    word: pa.Array
    term: np.ndarray
    edits: np.ndarray
    strength: np.ndarray
    abuse: np.ndarray


def normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase each distinct word and split it into subwords, dropping surrounding and separating punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), rf"[^\pL\pM\pN{_OBFUSCATION_CHARS}]+", " "
    )
    return TokenizedTexts.of(
        pc.replace_substring_regex(
            normalized,
            rf"(^| )[{_OBFUSCATION_CHARS}]+|[{_OBFUSCATION_CHARS}]+( |$)",
            " ",
        )
    )


class AbuseDetector:
    """Fuzzy-matches words against ``terms``. Words in ``allowlist`` are never treated as misspellings of a term."""

    def __init__(
        self,
        terms: Sequence[AbusiveTerm],
        allowlist: Collection[str],
        context: ContextWeights = ContextWeights(),
    ):
        self.terms = tuple(terms)
        self.innocent = frozenset(allowlist)
        self.context = context

    def find(self, words: TokenizedTexts) -> TermMatches:
        """Return the nearest term for each matching word, with the probability that it is abusive in context."""
        subwords = normalize_words(words)
        term_ids, distances, strengths = self._nearest_terms(
            to_python_list(subwords.distinct)
        )
        # If several subwords of a word match, use the strongest match.
        matched = np.flatnonzero(strengths[subwords.codes])
        matched = matched[np.argsort(strengths[subwords.codes[matched]], kind="stable")]
        best_subword = np.full(len(words.distinct), -1)
        best_subword[subwords.owners[matched]] = subwords.codes[matched]

        match_idx = np.flatnonzero((best_subword >= 0)[words.codes])
        text_idx = np.searchsorted(words.bounds, match_idx, "right") - 1
        subword_ids = best_subword[words.codes[match_idx]]
        raw_words = words.distinct.take(words.codes[match_idx])
        abuse_probs = self._abuse(words, subwords, match_idx, text_idx)
        return TermMatches(
            text_idx,
            match_idx - words.bounds[text_idx],
            raw_words,
            term_ids[subword_ids],
            distances[subword_ids],
            strengths[subword_ids],
            abuse_probs,
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(
            [term.word for term in self.terms],
            [len(term.strengths) - 1 for term in self.terms],
        )

    def _nearest_terms(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's nearest term, edit distance and strength (0 if unmatched). Ties go to the strongest term."""
        ranked_matches = sorted(
            (-distance, self.terms[term_id].strengths[distance], term_id, word_id)
            for word_id, term_id, distance in self._lexicon.matches(words).T.tolist()
            if distance == 0 or words[word_id] not in self.innocent
        )
        (term_ids, distances), strengths = np.zeros((2, len(words)), int), np.zeros(
            len(words)
        )
        for neg_distance, strength, term_id, word_id in ranked_matches:
            term_ids[word_id], distances[word_id], strengths[word_id] = (
                term_id,
                -neg_distance,
                strength,
            )
        return term_ids, distances, strengths

    def _abuse(
        self,
        words: TokenizedTexts,
        subwords: TokenizedTexts,
        match_idx: np.ndarray,
        text_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute each match's abuse probability from its context window. Windows do not cross text boundaries."""
        weights = self.context
        offsets = np.arange(-weights.window, weights.window + 1)
        window_idx = match_idx[:, None] + offsets
        in_bounds = (window_idx >= words.bounds[text_idx, None]) & (
            window_idx < words.bounds[text_idx + 1, None]
        )
        unique_codes, inverse_idx = np.unique(
            words.codes.take(window_idx, mode="clip"), return_inverse=True
        )

        def has_cue(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(
                subwords.distinct, pa.array(cues, subwords.distinct.type)
            ).to_numpy(zero_copy_only=False)
            return (
                in_bounds & (subwords.totals(is_cue) > 0)[unique_codes][inverse_idx]
            ).any(axis=1)

        quote_logits = weights.in_quotes * _compute_quote_scores(
            words, match_idx, text_idx, weights.window
        )
        cue_logits = weights.mention * has_cue(
            MENTION_WORDS
        ) + weights.address * has_cue(SECOND_PERSON_WORDS)
        return sigmoid(weights.base + quote_logits + cue_logits)


def _compute_quote_scores(
    words: TokenizedTexts, match_idx: np.ndarray, text_idx: np.ndarray, window: int
) -> np.ndarray:
    """Score 1 for each match enclosed by opening and closing quotes in the same text, at any distance.

    An unpaired quote scores 0.5 if it is within ``window`` words of the match. All other matches score 0.
    """
    if not len(match_idx):
        return np.zeros(0)

    def find_quote_positions(pattern: str) -> np.ndarray:
        is_quote = pc.match_substring_regex(words.distinct, pattern).to_numpy(
            zero_copy_only=False
        )
        return np.concatenate(
            [[-1], np.flatnonzero(is_quote[words.codes]), [len(words.codes)]]
        )

    open_positions = find_quote_positions(_OPENING_QUOTE_PATTERN)
    close_positions = find_quote_positions(_CLOSING_QUOTE_PATTERN)
    next_open = np.searchsorted(open_positions, match_idx, "right")
    next_close = np.searchsorted(close_positions, match_idx)
    start = open_positions[next_open - 1]
    stop = close_positions[next_close]
    is_opened = (start >= words.bounds[text_idx]) & (
        start > close_positions[next_close - 1]
    )
    is_closed = (stop < words.bounds[text_idx + 1]) & (stop < open_positions[next_open])
    has_nearby_quote = (is_opened & (match_idx - start <= window)) | (
        is_closed & (stop - match_idx <= window)
    )
    return np.where(is_opened & is_closed, 1, has_nearby_quote / 2)
