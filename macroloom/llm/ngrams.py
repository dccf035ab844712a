"""Hashed word n-grams: the CRC-32 of every n-gram, computed without concatenating the words.

CRCs are linear: the checksum of two concatenated strings is the checksum of the second XORed with the checksum of the
first, shifted by the second's length. Each distinct word is therefore hashed once, and each n-gram takes only a few
table lookups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from macroloom.llm.words import TokenizedTexts, to_python_list

_CHECKSUM_BYTES = 4


@dataclass(frozen=True)
class NgramHasher:
    """Feature hasher that maps space-joined n-grams of 1 to ``longest`` words into ``n_buckets`` buckets."""

    longest: int = 2
    n_buckets: int = 10_000

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket of every n-gram and the index of the text it belongs to."""
        vocabulary = to_python_list(words.distinct.cast(pa.large_binary()))
        word_crcs = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
        lengths, length_indices = np.unique(
            pc.binary_length(words.distinct).to_numpy(), return_inverse=True
        )
        space_crcs = np.array(
            [_shift_checksum(zlib.crc32(b" "), length) for length in lengths.tolist()],
            np.uint32,
        )
        space_prefixed_crcs = word_crcs ^ space_crcs[length_indices]
        shift_tables = _build_shift_tables(lengths + 1)

        checksums = word_crcs[words.codes]
        text_indices = words.owners
        yield checksums % self.n_buckets, text_indices
        for step in range(1, self.longest):
            prefix_crcs = checksums[:-1]
            last_words = words.codes[step:]
            checksums = space_prefixed_crcs[last_words]
            row_offsets = 256 * length_indices[last_words]
            for byte, table in enumerate(shift_tables):
                checksums ^= table.take(row_offsets + (prefix_crcs >> 8 * byte & 255))
            in_same_text = text_indices[:-step] == text_indices[step:]
            yield checksums[in_same_text] % self.n_buckets, text_indices[step:][
                in_same_text
            ]


def _shift_checksum(checksum: int, n_bytes: int) -> int:
    """Return a checksum's contribution to the combined CRC after ``n_bytes`` more bytes are appended."""
    return zlib.crc32(bytes(n_bytes), checksum) ^ zlib.crc32(bytes(n_bytes))


def _build_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build lookup tables for :func:`_shift_checksum`, indexed by checksum byte position, length and byte value."""
    shifted_bits = [
        [_shift_checksum(1 << bit, length) for length in lengths.tolist()]
        for bit in range(8 * _CHECKSUM_BYTES)
    ]
    shifted_bits = np.array(shifted_bits, np.uint32).reshape(
        _CHECKSUM_BYTES, 8, len(lengths), 1
    )
    tables = np.zeros((_CHECKSUM_BYTES, len(lengths), 1), np.uint32)
    for bit in range(8):
        tables = np.concatenate([tables, tables ^ shifted_bits[:, bit]], axis=2)
    return tables
