"""Array, struct and map expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from macroloom.catalog import FORECAST_HORIZONS
from macroloom.functions.numbers import rounded
from macroloom.functions.sql import literal, quoted


def double_array(values: Iterable[str]) -> str:
    """Build an ``array<double>``, which may be empty."""
    return f"cast(array({', '.join(values)}) AS array<double>)"


def record(fields: Mapping[str, str] | Iterable[str]) -> str:
    """Build a struct from column names, or from a mapping of field name to expression."""
    pairs = (
        fields.items()
        if isinstance(fields, Mapping)
        else ((name, quoted(name)) for name in fields)
    )
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in pairs)
        + ")"
    )


def sparse_map(entries: Mapping[str, str]) -> str:
    """Build a map from the given entries, omitting null values."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in entries.items())
    return (
        f"map_filter(map({pairs}), (entry_key, entry_value) -> entry_value IS NOT NULL)"
    )


def horizon_vector(prefix: str) -> str:
    """Combine columns ``<prefix>0`` to ``<prefix>4`` into an array, rounded to the published five decimal places."""
    return double_array(rounded(f"{prefix}{h}") for h in FORECAST_HORIZONS)


def unless_blank(values: str) -> str:
    """Return the array, or null if all its elements are null."""
    return f"if(array_max({values}) IS NULL, NULL, {values})"


def mean_ignore_nulls(values: str) -> str:
    """Compute the mean of an array's non-null elements; null if there are none."""
    non_null_values = f"array_compact({values})"
    return f"try_divide(aggregate({non_null_values}, 0D, (total, slot) -> total + slot), size({non_null_values}))"
