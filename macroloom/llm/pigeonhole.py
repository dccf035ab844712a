"""Partition-based digests such that any two similar sets share at least one (Arasu, Ganti and Kaushik 2006).

Tokens are hash-partitioned into parts. Two sets that differ in ``d`` tokens differ in at most ``d`` parts, so by the
pigeonhole principle one of any ``d + 1`` parts is identical in both. Each set emits digests for its largest parts,
which unrelated sets rarely share.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from macroloom.llm.words import group_indices, positions_within_groups, splitmix64_hash

# Inclusive upper bound of each set size class. A pair is matched using the partitioning of the larger set's class.
_SIZE_CLASS_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(54))).astype(np.int64)


def compute_partition_digests(sets: Sequence[np.ndarray], percent: int) -> pa.ListArray:
    """Compute digests for each set of 64-bit tokens. Sets with a Jaccard similarity of at least ``percent`` share one."""
    sizes = np.array([len(tokens) for tokens in sets])
    min_class, max_class = np.searchsorted(
        _SIZE_CLASS_BOUNDS, [sizes, 100 * sizes // percent]
    )
    n_partitionings = np.where(sizes > 0, max_class - min_class + 1, 0)
    if not n_partitionings.any():
        return pa.array([[]] * len(sets), pa.list_(pa.int64()))

    # Partition each set once for its own size class, and once for each larger class that a similar set could be in.
    set_indices = group_indices(n_partitionings)
    classes = min_class[set_indices] + positions_within_groups(n_partitionings)
    # Use 25% more parts than needed, so that even the largest sets in a class can skip their smallest parts.
    n_parts = (
        5 * (_max_symmetric_difference(_SIZE_CLASS_BOUNDS[classes], percent) + 1) // 4
    )
    tokens = splitmix64_hash(np.concatenate([sets[index] for index in set_indices]))
    token_parts = (
        (tokens >> 32).view(np.int64) % np.repeat(n_parts, sizes[set_indices])
    ).astype(np.intp)
    token_parts += np.repeat(np.cumsum(n_parts) - n_parts, sizes[set_indices])

    partitioning_ids = group_indices(n_parts)
    part_indices = positions_within_groups(n_parts)
    digests = splitmix64_hash(
        (part_indices * len(_SIZE_CLASS_BOUNDS) + classes[partitioning_ids]).view(
            np.uint64
        )
    )
    np.add.at(digests, token_parts, tokens)
    # Both sets of a pair sort their identical parts in the same order, and only differing parts can precede the first.
    largest_first = np.argsort(
        (partitioning_ids << 32)
        - np.bincount(token_parts, minlength=len(partitioning_ids)),
        kind="stable",
    )
    n_selected = _max_symmetric_difference(sizes, percent) + 1
    selected = digests[
        largest_first[part_indices < n_selected[set_indices][partitioning_ids]]
    ]
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(n_selected * n_partitionings)), selected.view(np.int64)
    )


def _max_symmetric_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum number of tokens by which a set of each size can differ from a similar set."""
    return (100 - percent) * sizes // percent
