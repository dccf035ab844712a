"""Word shingling, and the screening and verification steps that a document pair must pass to be linked."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macroloom.llm.graph import contract_to_stars
from macroloom.llm.setsketch import SetSketch
from macroloom.llm.words import TokenizedTexts, to_python_list, splitmix64_hash

# A pair is verified unless its estimated similarity is more than this many standard errors below the threshold.
SCREEN_STANDARD_ERRORS = 6


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after lowercasing A-Z.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    vocabulary = to_python_list(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles don't cross into the next one.
    padded = np.insert(hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0)
    shingles = padded
    for offset in range(1, width):
        shingles = splitmix64_hash(shingles[:-1]) + padded[offset:]
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


@dataclass(frozen=True)
class SimilarityRule:
    """Links documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    width: int
    percent: int
    sketch: SetSketch

    def summarize(self, texts: pa.Array) -> tuple[list, list, list]:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its sketch registers."""
        sets = compute_shingle_sets(texts, self.width)
        registers = [row.tobytes() for row in self.sketch.registers(sets)]
        return (
            [len(hashes) for hashes in sets],
            [xxhash.xxh3_128_digest(hashes) for hashes in sets],
            registers,
        )

    def shingles(self, texts: pa.Array) -> tuple[list[np.ndarray]]:
        """Return each text's shingles as signed 64-bit hashes."""
        return (
            [
                hashes.view(np.int64)
                for hashes in compute_shingle_sets(texts, self.width)
            ],
        )

    def screen(self, tile: list[dict]) -> Iterator[tuple]:
        """Yield the rows of a tile that may be linked according to their sketches, with their candidate ``partners``.

        Probe rows (``asks``) are compared with the build rows (``answers``) that share an LSH band with them. Pairs
        with the same ``label`` are already connected and are skipped. If the rows include their rare ``shingles``, a
        pair must also share one of those.
        """
        nodes, labels, sizes, is_probe, is_build = (
            np.array([row[name] for row in tile])
            for name in ("node", "label", "n_shingles", "asks", "answers")
        )
        registers = np.frombuffer(
            b"".join(row["registers"] for row in tile), np.uint8
        ).reshape(len(tile), -1)
        pair_mask = (
            is_probe[:, None]
            & is_build
            & (labels[:, None] != labels)
            & (~is_probe | (nodes[:, None] < nodes))
        )
        if "shingles" in tile[0]:
            pair_mask &= _get_candidate_pair_mask(tile, sizes)
        comparisons = []
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = np.flatnonzero(pair_mask[i])
            greater = registers[i] > registers[candidates]
            less = registers[i] < registers[candidates]
            band_diffs = (greater | less).reshape(
                len(candidates), self.sketch.bands, self.sketch.band_width
            )
            counts = np.stack(
                [
                    np.full(len(candidates), i),
                    candidates,
                    greater.sum(axis=1),
                    less.sum(axis=1),
                ]
            )
            comparisons.append(counts[:, ~band_diffs.any(axis=2).all(axis=1)])
        if not any(counts.size for counts in comparisons):
            return
        left, right, n_greater, n_less = np.concatenate(comparisons, axis=1)
        passed = (
            self.sketch.similarity(
                n_greater, n_less, sizes[left] / (sizes[left] + sizes[right])
            )
            >= self._least
        )
        left, right = left[passed], right[passed]
        for i in np.union1d(left, right):
            yield tile[i]["tile"], tile[i]["node"], tile[i]["label"], nodes[
                right[left == i]
            ]

    def verify(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Check rows against their ``partners`` by exact similarity. Return a spanning forest of the linked labels."""
        sets = compute_shingle_sets(
            pa.array([row["text"] for row in tile], pa.large_string()), self.width
        )
        sizes = np.array([len(hashes) for hashes in sets])
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        encoded_sets = [
            codes[start:stop] for start, stop in pairwise([0, *np.cumsum(sizes)])
        ]
        index_by_node = {row["node"]: i for i, row in enumerate(tile)}
        in_current_set, links = np.zeros(len(shingles), bool), []
        for i, row in enumerate(tile):
            if not row["partners"]:
                continue
            candidates = np.array([index_by_node[node] for node in row["partners"]])
            in_current_set[encoded_sets[i]] = True
            is_shared = in_current_set[
                np.concatenate([encoded_sets[j] for j in candidates])
            ]
            in_current_set[encoded_sets[i]] = False
            overlap = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                100 * overlap >= self.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            links += [(row["label"], tile[j]["label"]) for j in matches]
        return zip(
            *(
                endpoints.tolist()
                for endpoints in contract_to_stars(
                    *np.array(links, np.int64).reshape(-1, 2).T
                )
            )
        )

    @property
    def _least(self) -> float:
        threshold = min(self.percent / 100, 0.95)
        return threshold - SCREEN_STANDARD_ERRORS * math.sqrt(
            threshold * (1 - threshold) / self.sketch.size
        )


def _get_candidate_pair_mask(tile: list[dict], sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that share a rare shingle and fit each other's size limit (``reach``).

    Pairs in which one row is among the other's ``leaders`` are excluded.
    """
    index_by_node = {row["node"]: i for i, row in enumerate(tile)}
    inverted_index = defaultdict(list)
    for i, row in enumerate(tile):
        for shingle in row["shingles"]:
            inverted_index[shingle].append(i)
    mask = np.zeros((len(tile), len(tile)), bool)
    for postings in set(map(tuple, inverted_index.values())):
        mask[np.ix_(postings, postings)] = True
    for i, row in enumerate(tile):
        mask[i] &= sizes <= row["reach"]
        mask[
            i,
            [
                index_by_node[leader]
                for leader in row["leaders"]
                if leader in index_by_node
            ],
        ] = False
    return mask & mask.T


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
