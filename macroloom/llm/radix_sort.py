"""Distributed LSD radix sort that ranks all rows without collecting them to the driver or a single partition.

The key columns are concatenated into one bit string, which is split into digits. Each digit, least significant first,
takes one stable counting sort pass:

1. Count the rows per digit value in each block of consecutive positions.
2. Compute each block's offsets as prefix sums of these counts, ordered by digit value and then by block.
3. Set each row's new position to its offset plus the number of preceding rows in its block with the same digit value.

Block size is bounded, so skewed keys add no extra cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from macroloom.functions.sql import constant_at, alias_expressions, over, quoted
from macroloom.operators.partitioning import (
    get_heavy_key_threshold,
    materialize,
    scratch_tables,
)
from macroloom.operators.reshape import aggregate, with_columns

# Capped because one count per digit value and pass is collected to the driver and sent to every task.
MAX_DIGIT_BITS = 16

_BUCKET_COLUMNS = ("block", "digit")


class SortKey(NamedTuple):
    """An integer column to sort by. Nulls sort last in either direction."""

    column: str
    descending: bool = False


class _KeyField(NamedTuple):
    """A field of the composite key: an expression whose lowest ``bits`` bits are compared as an unsigned integer."""

    value: str
    bits: int


def rank_by_radix_sort(
    df: DataFrame, keys: Sequence[SortKey], digit_bits: int = 12
) -> DataFrame:
    """Add a 1-based ``rank`` column ordered by ``keys``. The sort is stable, so ties keep their input order.

    Every pass rewrites the table, so keep rows narrow. Only the bits needed for each key's value range are sorted. An
    existing ``rank`` column is replaced, and empty input returns no rows.
    """
    if not keys or not 0 < digit_bits <= MAX_DIGIT_BITS:
        raise ValueError(
            f"Give one key at least, and digits of 1 to {MAX_DIGIT_BITS} bits."
        )
    key_exprs = {
        f"key_{i}": f"{'~' * key.descending}bigint({quoted(key.column)})"
        for i, key in enumerate(keys)
    }
    with scratch_tables(df.sparkSession) as scratch:
        keyed_df = scratch(
            df.selectExpr(
                "struct(*) AS row",
                *alias_expressions(key_exprs),
                "monotonically_increasing_id() AS position",
            )
        )
        digit_exprs = _build_digit_expressions(
            _fields(keyed_df, list(key_exprs)), digit_bits
        )
        *early_passes, last_pass = zip(
            digit_exprs, _compute_digit_offsets(keyed_df, digit_exprs)
        )
        for digit_expr, digit_offsets in early_passes:
            keyed_df = scratch(_counting_sort_pass(keyed_df, digit_expr, digit_offsets))
        columns = {
            name: f"row.{quoted(name)}" for name in df.columns if name.lower() != "rank"
        }
        return materialize(
            _counting_sort_pass(keyed_df, *last_pass).selectExpr(
                *alias_expressions(columns), "position + 1 AS rank"
            )
        )


def _fields(df: DataFrame, keys: Sequence[str]) -> list[_KeyField]:
    """Build the composite key fields, most significant first: for each key, a null bit if needed, then its value."""
    key_stats = df.selectExpr(
        *(f"struct(min({key}), max({key}), count_if({key} IS NULL))" for key in keys)
    ).first()
    fields = []
    for key, (min_value, max_value, n_nulls) in zip(keys, key_stats):
        bits = 0 if min_value is None else (max_value - min_value).bit_length()
        # If subtracting the minimum would overflow, flip the sign bit instead, which gives the same order.
        unsigned_expr = (
            f"{key} - ({min_value or 0}L)"
            if bits < 64
            else f"{key} ^ shiftleft(1L, 63)"
        )
        fields += [
            _KeyField(f"bigint({key} IS NULL)", min(n_nulls, 1)),
            _KeyField(f"coalesce({unsigned_expr}, 0L)", bits),
        ]
    return fields


def _build_digit_expressions(fields: Sequence[_KeyField], max_bits: int) -> list[str]:
    """Split the composite key into equal-width digits, least significant first. A digit may span several fields."""
    *bit_offsets, key_bits = accumulate(
        (field.bits for field in reversed(fields)), initial=0
    )
    if not key_bits:
        return ["0"]
    width = math.ceil(key_bits / math.ceil(key_bits / max_bits))
    digit_exprs = []
    for start in range(0, key_bits, width):
        shifted_fields = (
            f"shiftleft(shiftrightunsigned({field.value}, {max(start - offset, 0)}), {max(offset - start, 0)})"
            for field, offset in zip(reversed(fields), bit_offsets)
            if max(start, offset) < min(start + width, offset + field.bits)
        )
        digit_exprs.append(f"int(({' | '.join(shifted_fields)}) & {2**width - 1})")
    return digit_exprs


def _compute_digit_offsets(
    df: DataFrame, digit_exprs: Sequence[str]
) -> list[list[int]]:
    """Compute each digit value's start offset per pass. Offsets don't depend on row order, so one scan is enough."""
    digits_df = df.selectExpr(
        f"posexplode(array({', '.join(digit_exprs)})) AS (pass_no, digit)"
    )
    histograms = [{} for _ in digit_exprs]
    for pass_no, digit, n_rows in aggregate(
        digits_df, digits_df.columns, {"n_rows": "count(1)"}
    ).collect():
        histograms[pass_no][digit] = n_rows
    return [
        list(
            accumulate(
                (counts.get(n, 0) for n in range(max(counts, default=0))), initial=0
            )
        )
        for counts in histograms
    ]


def _counting_sort_pass(
    df: DataFrame, digit_expr: str, digit_offsets: Sequence[int]
) -> DataFrame:
    """Update each row's ``position`` to its index after a stable sort on one digit."""
    bucketed = with_columns(
        df,
        {
            "block": f"position DIV {get_heavy_key_threshold(df.sparkSession)}",
            "digit": digit_expr,
        },
    )
    preceding_count = (
        f"sum(n_rows) {over(['digit'], 'block', 'ROWS UNBOUNDED PRECEDING')} - n_rows"
    )
    bucket_offsets = aggregate(
        bucketed, _BUCKET_COLUMNS, {"n_rows": "count(1)"}
    ).selectExpr(
        *_BUCKET_COLUMNS,
        f"{constant_at(digit_offsets, 'digit')} + {preceding_count} AS first_position",
    )
    new_position = (
        f"first_position + row_number() {over(_BUCKET_COLUMNS, 'position')} - 1"
    )
    return with_columns(
        bucketed.join(bucket_offsets, list(_BUCKET_COLUMNS)), {"position": new_position}
    ).select(*df.columns)
