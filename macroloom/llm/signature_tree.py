"""Bitmap signatures for groups of sets, the pair-pruning bound, and the in-memory levels of the signature tree.

The upper levels are tables, which :mod:`macroloom.llm.jaccard_join` builds and traverses with the same bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from macroloom.llm.words import to_utf8_bytes, group_indices

# The statistics a node stores besides the OR of its sets' bitmaps, and how its parent aggregates them. A set's
# ``tokens`` exclude those that no candidate has, so their count (``shareable``) is an upper bound on any overlap.
# ``collisions`` counts the tokens that mapped to a bit the set had already set. Sets are only linked within a
# neighbourhood, and sets with the same label are already connected.
BOUND_AGGREGATIONS = {
    "least_size": "min",
    "most_shareable": "max",
    "most_collisions": "max",
    "least_neighbourhood": "min",
    "most_neighbourhood": "max",
    "least_label": "min",
    "most_label": "max",
}
SIGNATURE_SCHEMA = ", ".join(
    ["bitmap binary", *(f"{name} bigint" for name in BOUND_AGGREGATIONS)]
)
# The bitmap width used by Spark's ``bitmap_or_agg``.
STORED_BITS = 32768

Signatures = Mapping[str, np.ndarray]

_AGGREGATION_UFUNCS = {"min": np.minimum, "max": np.maximum}
_FAN_OUT = 4
_BITS_PER_TOKEN = 16
_PAIR_BATCH_SIZE = 1024
_WORD_BATCH_SIZE = 1 << 20


def may_link(left: Signatures, right: Signatures, percent: int) -> np.ndarray:
    """Return a mask of node pairs that is false only where no new link between the two nodes' sets is possible."""
    common_bits = np.bitwise_count(left["bitmap"] & right["bitmap"]).sum(
        axis=1, dtype=np.int64
    )
    minimums = {
        name: np.minimum(left[name], right[name]) for name in BOUND_AGGREGATIONS
    }
    maximums = {
        name: np.maximum(left[name], right[name]) for name in BOUND_AGGREGATIONS
    }
    max_overlap = np.minimum(
        common_bits + minimums["most_collisions"], minimums["most_shareable"]
    )
    return (
        is_similar(max_overlap, left["least_size"] + right["least_size"], percent)
        & (maximums["least_neighbourhood"] <= minimums["most_neighbourhood"])
        & (minimums["least_label"] < maximums["most_label"])
    )


def is_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    """Return whether two sets have a Jaccard similarity of at least ``percent`` percent."""
    return 100 * overlap >= percent * (size_sum - overlap)


def serialize_signature(sets: pa.Table) -> dict[str, list]:
    """Return the ``SIGNATURE_SCHEMA`` columns for a single node covering all the given sets."""
    tokens = sets["tokens"].combine_chunks()
    set_indices = group_indices(tokens.value_lengths().to_numpy())
    bits = tokens.flatten().to_numpy() % STORED_BITS
    node = _build_parent_signatures(
        _build_leaf_signatures(sets, set_indices, bits, STORED_BITS), len(sets)
    )
    return {
        "bitmap": [node["bitmap"].tobytes()],
        **{name: node[name].tolist() for name in BOUND_AGGREGATIONS},
    }


def deserialize_signatures(structs: pa.StructArray) -> Signatures:
    """Convert ``SIGNATURE_SCHEMA`` structs to the arrays that :func:`may_link` expects."""
    bitmaps = to_utf8_bytes(structs.field("bitmap"))[0].reshape(
        len(structs), STORED_BITS // 8
    )
    return {
        "bitmap": bitmaps,
        **{name: structs.field(name).to_numpy() for name in BOUND_AGGREGATIONS},
    }


class Tile:
    """An in-memory signature tree for self-joining one block of sets, or for joining two blocks.

    ``sets`` has the columns ``block``, ``position``, ``neighbourhood``, ``label``, ``n_shingles`` and ``tokens``.
    Tokens are re-encoded per tile, so the bitmaps are narrow and, for a cluster of similar sets, collision-free.
    """

    def __init__(self, sets: pa.Table, percent: int):
        sets = sets.sort_by("position")
        tokens = sets["tokens"].combine_chunks()
        blocks = sets["block"].to_numpy()
        codes = tokens.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        set_indices = group_indices(tokens.value_lengths().to_numpy())[is_shared[codes]]
        codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        n_bits = 64 * max(
            1,
            math.ceil(
                min(is_shared.sum(), _BITS_PER_TOKEN * len(codes) / len(sets)) / 64
            ),
        )

        self._percent = percent
        self._sets = np.split(
            codes, np.searchsorted(set_indices, np.arange(1, len(sets)))
        )
        # A pair's left index is below ``_left_stop``, and its right index is at least ``_right_start``.
        self._left_stop = (blocks == blocks[0]).sum()
        self._right_start = (blocks != blocks[-1]).sum()
        self._levels = [
            _build_leaf_signatures(sets, set_indices, codes % n_bits, n_bits)
        ]
        while len(self._levels[-1]["bitmap"]) > 1:
            self._levels.append(_build_parent_signatures(self._levels[-1], _FAN_OUT))

    def all_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield both labels and the overlap for every pair of similar sets with different labels."""
        labels = self._levels[0]["least_label"]
        for pairs in self.candidates():
            yield from (
                (labels[a], labels[b], overlap)
                for a, b in pairs
                if (overlap := self._linking_overlap(a, b))
            )

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Pair each label with the minimum label of its component under :meth:`all_links`, omitting self-links.

        Each link found merges two labels, which prunes every node pair inside the merged component. A cluster of
        similar sets therefore needs about one comparison per member.
        """
        original = self._levels[0]["least_label"]
        labels = original.copy()
        for pairs in self.candidates():
            for a, b in pairs:
                if labels[a] != labels[b] and self._linking_overlap(a, b):
                    labels[labels == max(labels[a], labels[b])] = min(
                        labels[a], labels[b]
                    )
            self._relabel(labels)
        return iter(set(zip(original[original != labels], labels[original != labels])))

    def candidates(self) -> Iterator[list[list[int]]]:
        """Traverse node pairs depth-first, yielding batches of the set pairs that are not pruned at any level."""
        batch_size = min(
            _PAIR_BATCH_SIZE,
            math.ceil(_WORD_BATCH_SIZE / self._levels[0]["bitmap"].shape[1]),
        )
        stack = [(len(self._levels) - 1, np.zeros((1, 2), np.int64))]
        while stack:
            height, pairs = stack.pop()
            left, right = (
                {name: values[nodes] for name, values in self._levels[height].items()}
                for nodes in pairs.T
            )
            pairs = pairs[may_link(left, right, self._percent)]
            if height:
                children = self._child_pairs(pairs, height - 1)
                stack += (
                    (height - 1, children[i : i + batch_size])
                    for i in reversed(range(0, len(children), batch_size))
                )
            elif len(pairs):
                yield pairs.tolist()

    def _child_pairs(self, pairs: np.ndarray, height: int) -> np.ndarray:
        children = (
            _FAN_OUT * pairs[:, None]
            + np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, -1).T
        ).reshape(-1, 2)
        (left, right), n_sets = children.T, _FAN_OUT**height
        is_valid = (left <= right) & (right * n_sets < len(self._sets))
        return children[
            is_valid
            & (left * n_sets < self._left_stop)
            & ((right + 1) * n_sets > self._right_start)
        ]

    def _linking_overlap(self, left: int, right: int) -> int:
        """Return the exact overlap of two sets if they meet the similarity threshold, otherwise 0."""
        sizes = self._levels[0]["least_size"]
        overlap = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        return (
            overlap
            if is_similar(overlap, sizes[left] + sizes[right], self._percent)
            else 0
        )

    def _relabel(self, labels: np.ndarray) -> None:
        label_bounds = {"least_label": labels, "most_label": labels}
        for level in self._levels:
            level.update(label_bounds)
            label_bounds = _build_parent_signatures(label_bounds, _FAN_OUT)


def _build_leaf_signatures(
    sets: pa.Table, set_indices: np.ndarray, bits: np.ndarray, n_bits: int
) -> dict[str, np.ndarray]:
    """Build one leaf node per set from each token's set index and bit position."""
    bitmaps = np.zeros((len(sets), n_bits // 64), np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(),
        (set_indices * n_bits + bits) >> 6,
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    token_counts = np.bincount(set_indices, minlength=len(sets))
    return {
        "bitmap": bitmaps,
        "least_size": sets["n_shingles"].to_numpy(),
        "most_shareable": token_counts,
        "most_collisions": token_counts
        - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64),
        **{
            f"{bound}_{name}": sets[name].to_numpy()
            for name in ("neighbourhood", "label")
            for bound in ("least", "most")
        },
    }


def _build_parent_signatures(nodes: Signatures, fan_out: int) -> dict[str, np.ndarray]:
    """Aggregate each group of ``fan_out`` consecutive nodes into a parent node."""
    ufuncs = {
        "bitmap": np.bitwise_or,
        **{name: _AGGREGATION_UFUNCS[agg] for name, agg in BOUND_AGGREGATIONS.items()},
    }
    return {
        name: ufuncs[name].reduceat(values, np.arange(0, len(values), fan_out))
        for name, values in nodes.items()
    }
