"""Deduplication and source precedence rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType

from macroloom.functions.nested import record
from macroloom.functions.sql import case_when, literal, alias_expressions, over, quoted
from macroloom.operators.reshape import aggregate, with_columns

ColumnSelection = Mapping[str, str] | Sequence[str] | None

# A small number of fixed-width columns is aggregated column by column with a hash aggregate. Anything else is packed
# into a struct, which requires a sort aggregate.
_FIXED_WIDTH_TYPES = (NumericType, DateType, BooleanType)
_MAX_HASHED_COLUMNS = 20


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: ColumnSelection = None
) -> DataFrame:
    """Deduplicate by key, keeping the whole row with the greatest ``order_by``, including its null values.

    Rows that tie must be exact duplicates. ``columns`` selects or computes the non-key output columns and defaults to
    all of them. Map-side partial aggregation means that skewed keys add no extra cost.
    """
    return _deduplicate_by_key(df, keys, "max_by", order_by, columns)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: ColumnSelection = None
) -> DataFrame:
    """Deduplicate like :func:`keep_last`, but keep the row with the smallest ``order_by``."""
    return _deduplicate_by_key(df, keys, "min_by", order_by, columns)


def select_first_available_source(
    df: DataFrame, by: Sequence[str], candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select one source for each entire series. ``df`` has one row per series and date, and one column per source.

    For each entry of ``candidates``, a series uses the first listed column that is non-null on any of its dates. The
    values go to a column named after the entry and the source name to ``<entry>_source``. Nulls in the selected source
    are not filled from other sources.
    """
    source_exprs = {
        f"{name}_source": case_when(
            {f"count({source}) {over(by)} > 0": literal(source) for source in sources}
        )
        for name, sources in candidates.items()
    }
    value_exprs = {
        name: case_when(
            {f"{name}_source = {literal(source)}": source for source in sources}
        )
        for name, sources in candidates.items()
    }
    return with_columns(with_columns(df, source_exprs), value_exprs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: str,
    columns: ColumnSelection,
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    value_exprs = (
        alias_expressions(columns)
        if isinstance(columns, Mapping)
        else map(quoted, columns)
    )
    projected_df = df.selectExpr(*keys, *value_exprs, f"{order_by} AS precedence")
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        for field in projected_df.schema.fields[len(keys) :]
    )
    if is_fixed_width and len(columns) <= _MAX_HASHED_COLUMNS:
        return aggregate(
            projected_df,
            keys,
            {name: f"{agg_func}({quoted(name)}, precedence)" for name in columns},
        )
    packed_df = projected_df.selectExpr(
        *keys, "precedence", f"{record(list(columns))} AS candidate"
    )
    return aggregate(
        packed_df, keys, {"winner": f"{agg_func}(candidate, precedence)"}
    ).selectExpr(*keys, "winner.*")
