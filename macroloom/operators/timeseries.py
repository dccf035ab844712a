"""Operators on grouped time series. Inputs have one row per series (``by``) and period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from macroloom.functions.sql import case_when, alias_expressions, over
from macroloom.operators.reshape import aggregate, with_columns, union_all


def fill_calendar(df: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Add a row of nulls for every missing integer period between a series' first and last periods."""
    value_cols = [name for name in df.columns if name not in (*by, period)]
    spans_df = with_columns(
        df, {"span_end": f"coalesce(lead({period}) {over(by, period)} - 1, {period})"}
    )
    exploded_df = with_columns(
        spans_df, {"filled_period": f"explode(sequence({period}, span_end))"}
    )
    value_exprs = {
        name: f"if(filled_period = {period}, {name}, NULL)" for name in value_cols
    }
    return exploded_df.selectExpr(
        *by, f"filled_period AS {period}", *alias_expressions(value_exprs)
    )


def find_contiguous_blocks(df: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Return one row per run of consecutive periods (gaps and islands), with the size of the preceding gap.

    If several runs tie for the longest, ``is_longest`` flags the earliest.
    """
    labelled_df = with_columns(
        df, {"run": f"{period} - row_number() {over(by, period)}"}
    )
    runs_df = aggregate(
        labelled_df,
        [*by, "run"],
        {
            "first_period": f"min({period})",
            "last_period": f"max({period})",
            "periods": "int(count(1))",
        },
    )
    window = over(by, "first_period")
    return runs_df.selectExpr(
        *by,
        f"row_number() {window} AS block_no",
        "first_period",
        "last_period",
        "periods",
        f"first_period - lag(last_period) {window} - 1 AS gap_before",
        f"row_number() {over(by, 'periods DESC, first_period')} = 1 AS is_longest",
    )


def as_of_join(
    left_df: DataFrame,
    series_df: DataFrame,
    by: Sequence[str],
    date: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add to each left row the latest non-null observation of every value column on or before its date.

    The left rows are unioned with the observations and the values are forward-filled, which takes a single sort and
    avoids a range join. Observation dates are returned as ``<value>_date``.
    """
    observations_df = series_df.selectExpr(*by, date, *value_cols, "false AS is_probe")
    timeline_df = union_all(
        observations_df, with_columns(left_df, {"is_probe": "true"})
    )
    running_window = over(by, f"{date}, is_probe", "ROWS UNBOUNDED PRECEDING")
    forward_fill_exprs = {
        name: f"last({name}, true) {running_window}" for name in value_cols
    }
    date_exprs = {
        f"{name}_date": f"max(if({name} IS NULL, NULL, {date})) {running_window}"
        for name in value_cols
    }
    return (
        with_columns(timeline_df, {**forward_fill_exprs, **date_exprs})
        .where("is_probe")
        .drop("is_probe")
    )


def compute_vintage_revisions(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    quarter: str,
    horizons: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Compute each forecast vintage's revision from the previous vintage for the same target quarter.

    ``horizons`` are the forecast columns in target quarter order; all but the last get a revision ``d<column>``.
    ``quarter_step`` is the number of quarters since the previous vintage. When it is positive, the comparison uses the
    previous vintage's next horizon. For a step above 1 the target quarters no longer match, so ``strict`` returns null.
    """
    window = over(by, order_by)
    metadata_cols = [name for name in df.columns if name not in horizons]
    with_step_df = df.selectExpr(
        *metadata_cols,
        f"int({quarter} - lag({quarter}) {window}) AS quarter_step",
        *horizons,
    )
    is_rollover = "quarter_step = 1" if strict else "quarter_step > 0"
    previous_forecasts = {
        column: case_when(
            {
                "quarter_step = 0": f"lag({column}) {window}",
                is_rollover: f"lag({next_column}) {window}",
            }
        )
        for column, next_column in pairwise(horizons)
    }
    return with_columns(
        with_step_df,
        {
            f"d{column}": f"{column} - {previous}"
            for column, previous in previous_forecasts.items()
        },
    )
