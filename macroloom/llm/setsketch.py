"""SetSketch (Ertl 2021): MinHash values quantised on a logarithmic scale so that each fits in one byte."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from macroloom.llm.words import group_indices, splitmix64_hash

# SplitMix64 state increment: 2 ** 64 divided by the golden ratio.
_STRIDE = 0x9E3779B97F4A7C15
_BISECTION_STEPS = 10


@dataclass(frozen=True)
class SetSketch:
    """A sketch configuration with ``bands`` LSH bands of ``band_width`` registers each.

    Register ``i`` is ``floor(1 - log(x, base))``, clipped to a byte, where ``x`` is the minimum ``i``-th hash over the
    set's elements and hashes are exponentially distributed with ``rate``. The probability that two sets match in a
    register approximates their Jaccard similarity. The defaults support sets of up to 100 million elements.
    """

    bands: int = 40
    band_width: int = 8
    base: float = 1.1
    rate: float = 20.0

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> SetSketch:
        """Choose LSH banding so that two sets at exactly ``similarity`` share no band with probability ``miss_rate``.

        Uses the widest bands that still match with a probability of at least 1/4 each.
        """
        similarity = min(similarity, 0.95)
        band_width = max(1, int(math.log(1 / 4, similarity)))
        return cls(
            math.ceil(math.log(miss_rate, 1 - similarity**band_width)), band_width
        )

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.band_width

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers for each set of 64-bit hashes. An empty set gives all zeros.

        Each element generates ascending, exponentially spaced points and assigns each to a random register. It stops
        once its points can no longer lower any register's minimum, so most elements of a large set generate only one.
        """
        elements = np.concatenate(sets)
        set_ids = group_indices(np.array([len(members) for members in sets]))
        minima = np.full((len(sets), self.size), np.inf)
        last_points, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            draw_indices = np.arange(
                n_drawn, n_drawn + max(1, n_drawn // 4), dtype=np.uint64
            )
            random_bits = splitmix64_hash(elements + (draw_indices * _STRIDE)[:, None])
            points = last_points - np.log(((random_bits >> 32) + 0.5) / 2**32).cumsum(
                axis=0
            )
            register_indices = ((random_bits & 0xFFFFFFFF) * self.size >> 32).view(
                np.int64
            ) + set_ids * self.size
            np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
            is_active = points[-1] < minima.max(axis=1)[set_ids]
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            last_points = points[-1, is_active]
            n_drawn += len(draw_indices)
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.size)) / math.log(self.base)
        )
        return levels.clip(0, 255).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers for the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self, n_above: np.ndarray, n_below: np.ndarray, left_share: np.ndarray
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity for each pair of sets.

        ``n_above`` and ``n_below`` count the registers where the left sketch is greater or less than the right, and
        ``left_share`` is the left set's size divided by the sum of both sizes. The joint likelihood of the three
        outcomes (greater, less, equal) is concave in the similarity, so bisection on its derivative finds the maximum.
        """
        u = left_share
        v = 1 - left_share
        scale = 1 - 1 / self.base
        low = np.zeros_like(u)
        high = np.minimum(u / v, v / u)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            left_term = 1 - scale * (u - v * mid)
            right_term = 1 - scale * (v - u * mid)
            scaled_p_above = -np.log(left_term)
            scaled_p_below = -np.log(right_term)
            equal_term = (self.size - n_above - n_below) / (
                math.log(self.base) - scaled_p_above - scaled_p_below
            )
            slope = v / left_term * (
                equal_term - n_above / scaled_p_above
            ) + u / right_term * (equal_term - n_below / scaled_p_below)
            low = np.where(slope > 0, mid, low)
            high = np.where(slope > 0, high, mid)
        return (low + high) / 2
