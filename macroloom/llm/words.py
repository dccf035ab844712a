"""Vectorized processing of text columns in slices of a few megabytes.

Texts are tokenized once and the words are dictionary-encoded, so expensive operations run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Translation table that keeps ASCII letters (lowercased), digits and non-ASCII bytes, and maps the rest to spaces.
ALPHANUMERIC_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

SLICE_BYTES = 4 << 20
# Per-row overhead added to each text's size, which limits the number of short texts in a slice.
ROW_BYTES = 1 << 10


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Normalize non-null texts with ``ALPHANUMERIC_BYTES`` and tokenize them."""
        data, lengths = to_utf8_bytes(texts)
        buffers = (
            np.append(0, np.cumsum(lengths)),
            data.tobytes().translate(ALPHANUMERIC_BYTES),
        )
        return cls.of(
            pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return group_indices(self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text. ``values`` has one row per distinct word."""
        if values.ndim > 1:
            return np.column_stack(
                [self.totals(np.ascontiguousarray(column)) for column in values.T]
            )
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values.take(self.codes), self.bounds[:-1][non_empty]
        )
        return sums


def make_text_udf(func: Callable[..., Sequence], fields: str) -> Callable[..., Column]:
    """Wrap a function of Arrow string arrays in a UDF that takes column names and returns a struct of ``fields``.

    ``func`` must return one array or list per field. Null texts are passed to it as empty strings.
    """
    result_type = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(result_type))

    def process_slice(columns: Sequence[pa.Array]) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(func(*columns), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                process_slice([texts[rows] for texts in columns])
                for rows in slices(*columns)
            ]
        )
        release_unused_memory()
        return results

    return lambda *columns: process_batch(*map(whole_text, columns))


def release_unused_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise retain both Arrow's and NumPy's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def whole_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slices(
    *columns: pa.Array, most_bytes: int = SLICE_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices with about ``most_bytes`` of text each. Longer texts are never split."""
    end_offsets = np.cumsum(
        row_bytes + sum(pc.binary_length(texts).to_numpy() for texts in columns)
    )
    split_points = np.flatnonzero(np.diff(end_offsets // most_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(end_offsets)])
    )


def to_python_list(strings: pa.Array) -> list:
    """Convert an Arrow string or binary array to a Python list. Faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and the byte length of each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), np.fromiter(
        map(len, strings), np.int64
    )


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of contiguous groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
