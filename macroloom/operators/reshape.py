"""Projections, aggregations and conversions between wide and long formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.functions.nested import record
from macroloom.functions.sql import Constant, literal, alias_expressions, is_in, quoted

Label = Constant | tuple[Constant, ...]
LabelledColumns = Mapping[Label, Mapping[str, str]]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append columns, dropping any existing columns with the same name."""
    passthrough_cols = [quoted(name) for name in df.columns if name not in expressions]
    return df.selectExpr(
        *(["*"] if len(passthrough_cols) == len(df.columns) else passthrough_cols),
        *alias_expressions(expressions),
    )


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Append expensive columns so that each is evaluated exactly once per row.

    The optimizer inlines a regular projection into every filter and lambda that references it, which would reparse a
    document for each of its elements. Generator output is not inlined.
    """
    return df.selectExpr("*", f"inline(array({record(expressions)}))")


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the given aggregate expressions."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(expressions)))


def unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Sequence[str],
    exprs_by_label: LabelledColumns,
) -> DataFrame:
    """Unpivot from wide to long format, keeping nulls.

    Each input row produces one row per entry of ``exprs_by_label``. The entry's key populates the ``labels`` columns,
    and its value maps the remaining output columns to expressions.
    """
    fields = list(next(iter(exprs_by_label.values())))
    stack_args = []
    for label, exprs in exprs_by_label.items():
        stack_args += map(literal, label if isinstance(label, tuple) else (label,))
        stack_args += (exprs[field] for field in fields)
    output_cols = ", ".join(map(quoted, [*labels, *fields]))
    return df.selectExpr(
        *id_cols,
        f"stack({len(exprs_by_label)}, {', '.join(stack_args)}) AS ({output_cols})",
    )


def derive_and_unpivot(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Sequence[str],
    exprs_by_label: LabelledColumns,
) -> DataFrame:
    """Like :func:`unpivot`, but for window expressions, which must be evaluated before the rows are expanded."""
    wide_exprs, columns_by_label = _flatten_labelled_columns(exprs_by_label)
    return unpivot(
        df.selectExpr(*id_cols, *alias_expressions(wide_exprs)),
        id_cols,
        labels,
        columns_by_label,
    )


def aggregate_and_unpivot(
    df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    aggregates: LabelledColumns,
) -> DataFrame:
    """Aggregate to one row per key and label. Aggregating before unpivoting reduces the rows to sort and shuffle."""
    wide_exprs, columns_by_label = _flatten_labelled_columns(aggregates)
    return unpivot(aggregate(df, keys, wide_exprs), keys, labels, columns_by_label)


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, Constant],
    agg_expr: str,
) -> DataFrame:
    """Pivot from long to wide format in one aggregation. ``columns`` maps output names to values of ``pivot_col``."""
    aggregates = {
        name: f"{agg_expr} FILTER (WHERE {pivot_col} = {literal(value)})"
        for name, value in columns.items()
    }
    return aggregate(df.where(is_in(pivot_col, columns.values())), keys, aggregates)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on_keys(
    base_df: DataFrame, keys: Sequence[str], *other_dfs: DataFrame, how: str = "left"
) -> DataFrame:
    """Join tables with one row per key to a ``base_df`` without key skew. ``how='full'`` keeps every key.

    This suits tables already reduced to one row per day or month. For raw records, use
    :func:`macroloom.operators.partitioning.skew_join`.
    """
    return reduce(lambda acc, df: acc.join(df, list(keys), how), other_dfs, base_df)


def count_rows_by_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows for every key found in any of the tables, with one count column named after each table."""
    tagged_df = union_all(
        *(
            df.selectExpr(*keys, f"{literal(name)} AS origin")
            for name, df in tables.items()
        )
    )
    return pivot(tagged_df, keys, "origin", {name: name for name in tables}, "count(1)")


def _flatten_labelled_columns(
    exprs_by_label: LabelledColumns,
) -> tuple[dict[str, str], LabelledColumns]:
    """Assign each expression a unique column name. Return the expressions by column and the columns by label."""
    columns = {
        label: {field: f"{field}_{index}" for field in exprs_by_label[label]}
        for index, label in enumerate(exprs_by_label)
    }
    return {
        columns[label][field]: expr
        for label in exprs_by_label
        for field, expr in exprs_by_label[label].items()
    }, columns
