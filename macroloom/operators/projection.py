"""Local projections (Jordà 2005): one regression of the future outcome on the current shock per horizon."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from macroloom import catalog
from macroloom.functions.nested import double_array
from macroloom.functions.series import value_at_period_offset
from macroloom.functions.sql import constant_at, alias_expressions, over
from macroloom.operators.least_squares import FIT_SCHEMA, SharedControls
from macroloom.operators.matrices import ColumnArrays, map_series
from macroloom.operators.partitioning import (
    partition_for_compute,
    repartition_small_input,
)
from macroloom.operators.regression import confidence_band
from macroloom.operators.reshape import with_columns


@dataclass(frozen=True)
class ProjectionSpec:
    """Horizon, lags and confidence level. With ``in_levels``, the response is the level, not the cumulative change."""

    horizon: int = catalog.HORIZON
    shock_lags: int = catalog.SHOCK_LAGS
    outcome_lags: int = catalog.OUTCOME_LAGS
    confidence: float = catalog.CONFIDENCE
    in_levels: bool = False

    def __post_init__(self):
        if (
            min(self.horizon, self.shock_lags, self.outcome_lags) < 0
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                f"Horizon and lags can't be negative, and confidence must lie between 0 and 1: {self}"
            )


def compute_horizon_responses(
    levels_df: DataFrame, by: Sequence[str], period: str, horizon: int
) -> DataFrame:
    """Compute the change in ``level`` from the previous period to ``h`` calendar periods ahead.

    The input has one row per series and period. Returns ``level_ahead`` and ``response`` for each series, period and
    ``h`` where both levels exist.
    """
    lead_window = over(by, period, f"RANGE BETWEEN CURRENT ROW AND {horizon} FOLLOWING")
    window_exprs = {
        "base": value_at_period_offset("level", -1, by, period),
        "ahead": f"collect_list(struct({period} AS later, level AS level_ahead)) {lead_window}",
    }
    exploded_df = with_columns(
        repartition_small_input(levels_df, by), window_exprs
    ).selectExpr(*by, period, "base", "inline(ahead)")
    responses_df = exploded_df.selectExpr(
        *by,
        period,
        f"later - {period} AS h",
        "level_ahead",
        "level_ahead - base AS response",
    )
    return responses_df.where("response IS NOT NULL")


def fit_local_projections(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    outcomes: Mapping[str, str],
    spec: ProjectionSpec,
    regressors: str,
    controls: str,
    samples: str = "array(true)",
    by_component: bool = False,
    partitioned: bool = False,
) -> DataFrame:
    """Regress each of the ``outcomes`` (name -> level) on the series' shocks, for every horizon and sample.

    ``df`` has one row per series and integer period. ``regressors``, ``controls`` and ``samples`` are array expressions
    and may contain window functions over the series. An intercept and the outcome's own lags are added to the controls.
    Returns the output of :func:`macroloom.operators.regression.fit_series` per ``outcome`` and ``h``, plus the
    confidence bounds ``lo`` and ``hi``.

    With ``by_component``, ``regressors`` lists a shock followed by its components for each sample in turn, with the
    same number of components per sample. These are fitted one at a time on the same periods, and ``rss_share`` is each
    one's share of the shock's variation net of the controls. If any of them is unidentified, all are treated as such.

    Leads and lags are indexed from one vector per outcome inside the task. As columns, they would increase the data
    sorted and sent to the task roughly fortyfold. ``partitioned`` is passed to :func:`map_series`.
    """
    horizon = spec.horizon
    lags = spec.outcome_lags
    in_levels = spec.in_levels

    def fit_projections(series: ColumnArrays) -> Iterator[ColumnArrays]:
        period_idx = series[period] - series[period][0] + lags + 1
        padded_levels = np.full(
            (series["levels"].shape[1], period_idx[-1] + horizon + 1), np.nan
        )
        padded_levels[:, period_idx] = series["levels"].T
        row_mask = series["samples"].any(axis=1) & np.isfinite(series["controls"]).all(
            axis=1
        )
        if not row_mask.any():
            return
        origin_idx = period_idx[row_mask, None]
        shocks = series["regressors"][row_mask]
        sample_masks = series["samples"][row_mask]
        shared_controls = SharedControls(
            np.hstack([np.ones(origin_idx.shape), series["controls"][row_mask]])
        )
        solve = shared_controls.fit_parts if by_component else shared_controls.fit
        lead_idx = origin_idx + np.arange(horizon + 1)
        lag_idx = origin_idx - np.arange(1, lags + 2)
        for outcome_no, levels in enumerate(padded_levels):
            lead_levels = levels[lead_idx]
            lag_levels = levels[lag_idx]
            responses, own_lags = (
                (lead_levels, lag_levels[:, :-1])
                if in_levels
                else (lead_levels - lag_levels[:, :1], -np.diff(lag_levels))
            )
            for fit in solve(responses, shocks, own_lags, sample_masks):
                yield {"outcome_no": np.full(len(fit["n"]), outcome_no), **fit}

    design_exprs = {
        "levels": double_array(outcomes.values()),
        "regressors": regressors,
        "controls": controls,
        "samples": samples,
    }
    partitioned_df = df if partitioned else partition_for_compute(df, by)
    design_df = partitioned_df.selectExpr(*by, period, *alias_expressions(design_exprs))
    schema = f"outcome_no int, {FIT_SCHEMA}" + (
        ", rss_share double" if by_component else ""
    )
    fits_df = map_series(design_df, by, period, fit_projections, schema, partitioned)
    output_exprs = {
        "outcome": constant_at(outcomes, "outcome_no"),
        "h": "response_no",
        **confidence_band(spec.confidence),
    }
    return fits_df.selectExpr("*", *alias_expressions(output_exprs))
