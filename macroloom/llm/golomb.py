"""Golomb coding for sorted fingerprints.

Gaps between sorted uniform hashes follow a geometric distribution, for which Golomb coding is the optimal prefix code.
The divisor is a power of two (Rice coding). Remainders and unary quotients are stored separately so that decoding can
be vectorized.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# First value, number of gaps, bits per remainder.
_HEADER_FORMAT = "<qIB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative 64-bit integers. Duplicates are allowed."""
    gaps = np.diff(values)
    optimal_divisor = math.log(2) * int(values[-1] - values[0]) / max(1, len(gaps))
    remainder_width = round(math.log2(max(1.0, optimal_divisor)))
    remainder_bits = (gaps[:, None] >> np.arange(remainder_width) & 1).astype(np.uint8)
    end_offsets = np.cumsum((gaps >> remainder_width) + 1)
    quotient_bits = np.zeros(end_offsets.max(initial=0), np.uint8)
    quotient_bits[end_offsets - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, values[0], len(gaps), remainder_width)
        + np.packbits(np.append(remainder_bits, quotient_bits)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original values."""
    first_value, n_gaps, remainder_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded[struct.calcsize(_HEADER_FORMAT) :], np.uint8)
    )
    remainder_bits, quotient_bits = np.split(bits, [n_gaps * remainder_width])
    quotients = np.diff(np.flatnonzero(quotient_bits), prepend=-1) - 1
    gaps = quotients << remainder_width | remainder_bits.reshape(
        n_gaps, remainder_width
    ) @ (1 << np.arange(remainder_width))
    return np.cumsum(np.append(first_value, gaps))
