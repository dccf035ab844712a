"""Fuzzy detection of short license notices, tolerant of typos and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, so at least one seed must match exactly. A single
Aho-Corasick pass finds the seeds of all phrases. Only a small window around each seed is passed to the ``regex``
library, whose fuzzy matching verifies the notice and determines its edit distance.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from macroloom.llm.frames import with_struct_fields
from macroloom.llm.words import ALPHANUMERIC_BYTES, to_python_list, make_text_udf

CHARACTERS_PER_EDIT = 10

_SPAN_SCHEMA = (
    "label string, phrase string, edits int, similarity double, "
    "first_word bigint, n_words int, start bigint, stop bigint, found string"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A ``phrase`` that identifies a license. Matching ignores case and punctuation.

    Set ``name`` to the word that distinguishes this license if it is so short that any edit turns it into a different
    word. Like numbers, it must then match exactly.
    """

    label: str
    phrase: str
    name: str = ""
    edit_limit: int = 3

    @cached_property
    def words(self) -> str:
        """The normalized phrase used for matching."""
        return _normalize_text(self.phrase)

    @cached_property
    def exact_words(self) -> set[str]:
        """The words that must match exactly."""
        return {
            word
            for word in self.words.split(" ")
            if word.isdigit() or word == self.name.lower()
        }

    @property
    def max_edits(self) -> int:
        """The maximum allowed edit distance. Short phrases must match exactly."""
        return min(self.edit_limit, len(self.words) // CHARACTERS_PER_EDIT)


# Default notices for common licenses, based on their short names and standard phrases.
_SHORT_LICENSE_NAMES = ("agpl", "bsd", "epl", "gpl", "isc", "lgpl", "mit", "mpl")
LICENSE_NOTICES = (
    *(
        LicenseNotice(name, f"under the {name} license", name)
        for name in _SHORT_LICENSE_NAMES
    ),
    *(
        LicenseNotice(name, f"spdx license identifier {name}", name)
        for name in _SHORT_LICENSE_NAMES
    ),
    LicenseNotice("apache-2", "spdx license identifier apache 2"),
    LicenseNotice("agpl", "gnu affero general public license"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "creative commons attribution noderivatives"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc0", "cc0 1 0"),
    LicenseNotice("epl", "eclipse public license"),
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("lgpl", "gnu lesser general public license"),
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("public-domain", "released into the public domain"),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Add ``n_words`` and a ``notices`` array to a DataFrame with ``text``, without a shuffle.

    Matches are listed in text order. Each has a ``label``, ``phrase``, ``edits``, ``similarity`` (1 if exact),
    ``first_word`` (zero-based), ``n_words``, character offsets ``start`` and ``stop`` (exclusive), and the matched
    text, ``found``. Matches align to word boundaries, and numbers and short names must match exactly, so version 1
    does not match version 2 and "city" does not match "MIT". All exact matches are reported. A fuzzy match is dropped
    if it overlaps a match with fewer edits, or an earlier match with the same number.

    A null text is treated as empty and has no notices. Texts are never truncated. Duplicate rows get the same result.
    Existing columns with the same names are overwritten, and empty input produces empty output.
    """
    if not notices or not all(notice.words for notice in notices):
        raise ValueError("Give one notice at least, each with a word at least.")
    scan_udf = make_text_udf(
        NoticeMatcher(notices).scan,
        f"n_words bigint, notices array<struct<{_SPAN_SCHEMA}>>",
    )
    return with_struct_fields(docs, scan_udf("text"))


class _NoticeMatch(NamedTuple):
    """A notice match, with offsets into the normalized text."""

    edits: int
    start: int
    stop: int
    notice: int


class NoticeMatcher:
    """Searches texts for a fixed list of notices."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = tuple(dict.fromkeys(notices))

    def scan(self, texts: pa.Array) -> tuple[tuple[int, ...], tuple[list, ...]]:
        """Apply :meth:`find` to each text and return the results as two columns."""
        return tuple(zip(*map(self.find, to_python_list(texts))))

    def find(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notices, in the format described in :func:`scan_licenses`."""
        normalized = _normalize_text(text)
        candidates = {
            (notice_idx, end - offset)
            for end, postings in self._seeds.iter(normalized)
            for notice_idx, offset in postings
        }
        matches = {
            match
            for notice_idx, start in candidates
            if (match := self._verify(normalized, notice_idx, start))
        }
        spans = (
            list(self._spans(text, _resolve_overlaps(matches, len(normalized))))
            if matches
            else []
        )
        return normalized.count(" ") + bool(normalized), spans

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """An automaton mapping each seed to ``(notice index, offset of the seed's last character)`` pairs."""
        postings_by_seed = defaultdict(list)
        for notice_idx, notice in enumerate(self._notices):
            boundaries = (
                len(notice.words) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            )
            for start, stop in pairwise(boundaries):
                postings_by_seed[notice.words[start:stop]].append(
                    (notice_idx, stop - 1)
                )
        automaton = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            automaton.add_word(seed, postings)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        """Whole-word patterns for each notice, indexed by the maximum number of edits they allow."""
        return [
            [
                regex.compile(
                    rf"(?<![^ ])(?=[^ ])(?:{regex.escape(notice.words)}){{e<={edits}}}(?<=[^ ])(?![^ ])"
                )
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self._notices
        ]

    def _verify(
        self, normalized: str, notice_idx: int, start: int
    ) -> _NoticeMatch | None:
        """Return the notice's match with the fewest edits near the candidate offset ``start``, or None."""
        phrase = self._notices[notice_idx].words
        exact_words = self._notices[notice_idx].exact_words
        for edits, pattern in enumerate(self._patterns[notice_idx]):
            # A fuzzy search allows no insertion at its first character and cannot look past its last, so start the
            # window one character early and end it on a word boundary.
            window_start = max(0, start - edits - 1)
            window_end = start + len(phrase) + edits
            window_end = (
                len(normalized)
                if window_end >= len(normalized)
                else max(
                    window_start, normalized.rfind(" ", window_start, window_end + 1)
                )
            )
            if (
                match := pattern.search(normalized, window_start, window_end)
            ) and exact_words <= set(match[0].split(" ")):
                return _NoticeMatch(edits, *match.span(), notice_idx)
        return None

    def _spans(self, text: str, matches: Sequence[_NoticeMatch]) -> Iterator[tuple]:
        """Map match offsets in the normalized text back to spans in the original text."""
        masked_text = text.encode().translate(ALPHANUMERIC_BYTES).decode()
        word_starts, word_stops = np.array(
            [word.span() for word in re.finditer("[^ ]+", masked_text)]
        ).T
        normalized_stops = np.cumsum(word_stops - word_starts + 1) - 1
        for match in matches:
            notice = self._notices[match.notice]
            first_word, last_word = np.searchsorted(
                normalized_stops, [match.start, match.stop]
            ).tolist()
            start = int(word_starts[first_word])
            stop = int(word_stops[last_word])
            similarity = 1 - match.edits / len(notice.words)
            metrics = (match.edits, similarity)
            location = (first_word, last_word - first_word + 1, start, stop)
            yield notice.label, notice.phrase, *metrics, *location, text[start:stop]


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(ALPHANUMERIC_BYTES).split()).decode()


def _resolve_overlaps(
    matches: set[_NoticeMatch], text_length: int
) -> list[_NoticeMatch]:
    """Return all exact matches and the fuzzy matches that do not overlap a better one, in text order."""
    covered = np.zeros(text_length, bool)
    selected = []
    for match in sorted(matches):
        if match.edits == 0 or not covered[match.start : match.stop].any():
            covered[match.start : match.stop] = True
            selected.append(match)
    return sorted(selected, key=lambda match: (match.start, match.notice))
