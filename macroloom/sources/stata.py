"""Decode Stata datasets stored in a binary column, in parallel across files."""

import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from macroloom.operators.matrices import to_arrow

# Decoded files are flushed once the buffer reaches this size, regardless of how many remain in the input batch.
CHUNK_BYTES = 1 << 20
_FILE_OVERHEAD_BYTES = 1024

# Stata stores dates as days since 1960-01-01. These bounds correspond to 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -715_509, 2_936_549


def read_stata(content: bytes | None, **options: object) -> pd.DataFrame | None:
    """Read one dataset with missing-value codes as NaN. Return None if it is corrupt or lacks any of ``columns``."""
    try:
        return pd.read_stata(io.BytesIO(content), convert_categoricals=False, **options)
    except Exception:
        # The pandas reader has no dedicated exception type, so corrupt input can raise almost anything.
        return None


def decode_stata_batches(
    files: Iterable[bytes | None], variables: Sequence[str]
) -> Iterator[pa.Array]:
    """Decode files in order for :func:`parse_stata_observations`, in chunks and without creating Python numbers."""
    chunk, buffered_bytes = [], 0
    for content in files:
        pdf = read_stata(content, columns=variables, convert_dates=False)
        is_valid = pdf is not None and all(
            map(pd.api.types.is_numeric_dtype, pdf.dtypes)
        )
        values = (
            pdf.to_numpy(dtype=float) if is_valid else np.empty((0, len(variables)))
        )
        chunk.append(
            pa.ListArray.from_arrays(
                [0, len(values)], to_arrow(values), mask=pa.array([not is_valid])
            )
        )
        buffered_bytes += values.nbytes + _FILE_OVERHEAD_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_arrays(chunk)
            chunk, buffered_bytes = [], 0
    if chunk:
        yield pa.concat_arrays(chunk)


def parse_stata_observations(content_column: str, variables: Sequence[str]) -> Column:
    """Parse each file's observations into arrays of the given numeric variables.

    The result is null if the file is corrupt or any of the variables is missing or non-numeric.
    """

    @F.arrow_udf("array<array<double>>")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from decode_stata_batches((file.as_py() for file in batch), variables)

    return decode_batches(content_column)


def stata_date(days: str) -> str:
    """Return a SQL expression that converts a Stata daily value to a date, or null if it is missing or out of range."""
    return f"if({days} BETWEEN {FIRST_DAY} AND {LAST_DAY}, date_add(DATE'1960-01-01', int(floor({days}))), NULL)"
