"""Local projections of the six macro outcomes on a policy shock, under default and alternative specifications."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from macroloom import catalog
from macroloom.catalog import (
    ECONOMY_KEY,
    ECONOMY_MONTH_KEY,
    MACRO_CONTROLS,
    MARKET_CONTROLS,
    STAFF_CONTROLS,
)
from macroloom.functions.dates import format_month_label
from macroloom.functions.nested import double_array
from macroloom.functions.numbers import log_level
from macroloom.functions.series import calendar_lags, event_lags
from macroloom.functions.sql import all_not_null, constant_at, alias_expressions
from macroloom.operators.projection import (
    ProjectionSpec,
    compute_horizon_responses,
    fit_local_projections,
)
from macroloom.operators.regression import INTERCEPT, with_fitted_values
from macroloom.operators.reshape import derive_and_unpivot, join_on_keys, unpivot
from macroloom.plans.estimation.sample import (
    SampleSpec,
    aggregate_monthly_shock,
    build_shock_calendar,
    lagged_shocks,
)
from macroloom.plans.monthly.macro import (
    EVENT_OVERRIDES,
    build_macro_calendar,
    aggregate_events_by_month,
)
from macroloom.plans.monthly.staff import staff_controls
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.plans.shocks.curve_factors import FACTORS
from macroloom.plans.shocks.event_table import with_curve_factors
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

ESTIMATE_COLUMNS = ("outcome", "h", "n", "k", "beta", "se")
BAND_COLUMNS = ("lo", "hi")
IS_DETERMINED = "beta IS NOT NULL"

OUTCOME_LEVELS = {
    outcome: log_level(column) if outcome in catalog.LOG_OUTCOMES else column
    for outcome, column in catalog.OUTCOMES.items()
}
OUTCOME_COLUMNS = tuple(catalog.OUTCOMES.values())

_MONTH_COLUMNS = (*ECONOMY_MONTH_KEY, "zlb", *OUTCOME_COLUMNS)
_SAMPLE_FLAGS = ("include_zlb", "include_covid", "exclude_unscheduled")


def build_outcome_months(macro: DataFrame, controls: Sequence[str] = ()) -> DataFrame:
    """Build the macro calendar with the outcomes' source columns and any ``controls``."""
    return build_macro_calendar(macro, [*OUTCOME_COLUMNS, *controls])


def build_shock_terms(
    spec: ProjectionSpec, impute_zeros: bool = False, controls: str = double_array([])
) -> dict[str, str]:
    """Build a shock calendar's ``regressors`` (the shock) and ``controls`` (its lags, then any extra controls)."""
    return {
        "regressors": double_array(["shock_or_zero" if impute_zeros else "shock"]),
        "controls": f"concat({lagged_shocks(spec.shock_lags, impute_zeros)}, {controls})",
    }


def fit_outcome_projections(
    months: DataFrame,
    terms: Mapping[str, str],
    spec: ProjectionSpec,
    samples: Sequence[SampleSpec] = (SampleSpec(),),
    by: Sequence[str] = ECONOMY_KEY,
    partitioned: bool = False,
) -> DataFrame:
    """Project the outcomes on the ``regressors`` and ``controls`` in ``terms``, given all available months."""
    sample_flags = f"array({', '.join(sample.includes for sample in samples)})"
    return fit_local_projections(
        months,
        by,
        "month_no",
        OUTCOME_LEVELS,
        spec,
        samples=sample_flags,
        partitioned=partitioned,
        **terms,
    )


def fit_default_projection(
    macro: DataFrame,
    prepared_events: DataFrame,
    spec: ProjectionSpec = ProjectionSpec(),
) -> DataFrame:
    """Fit the default shock on the default sample and return all statistics for fits with a non-null estimate."""
    months = build_shock_calendar(build_outcome_months(macro), prepared_events)
    return fit_outcome_projections(months, build_shock_terms(spec), spec).where(
        IS_DETERMINED
    )


@job
def outcome_horizon_responses(
    spark: SparkSession, data_dir: str, horizon: int = catalog.HORIZON
) -> DataFrame:
    """Compute each macro outcome's cumulative change from the previous month to every month up to ``horizon`` ahead."""
    months = build_outcome_months(read_table(spark, data_dir, "macro_months"))
    levels = unpivot(
        months,
        ECONOMY_MONTH_KEY,
        ["outcome"],
        {name: {"level": expr} for name, expr in OUTCOME_LEVELS.items()},
    )
    return compute_horizon_responses(
        levels, [*ECONOMY_KEY, "outcome"], "month_no", horizon
    ).selectExpr(
        *ECONOMY_KEY,
        f"{format_month_label('month_no')} AS month",
        "outcome",
        "h",
        "level_ahead",
        "response",
    )


@job
def level_projection_irf(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Estimate impulse responses in levels instead of cumulative changes."""
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    fits = fit_default_projection(
        macro, prepared_events, ProjectionSpec(in_levels=True, **settings)
    )
    return fits.select(*ECONOMY_KEY, *ESTIMATE_COLUMNS, *BAND_COLUMNS)


@job
def macro_control_projection(
    spark: SparkSession,
    data_dir: str,
    macro_lags: int = catalog.MACRO_LAGS,
    **settings: float,
) -> DataFrame:
    """Estimate impulse responses on all months, imputing missing shocks as zero and adding lags of all macro controls.

    The design matrix is wide, so fits with too few months are kept with null estimates.
    """
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    spec = ProjectionSpec(**settings)
    lagged_controls = calendar_lags(MACRO_CONTROLS, macro_lags, ECONOMY_KEY, "month_no")
    months = build_shock_calendar(
        build_outcome_months(macro, MACRO_CONTROLS), prepared_events
    )
    terms = build_shock_terms(spec, impute_zeros=True, controls=lagged_controls)
    return fit_outcome_projections(months, terms, spec).select(
        *ECONOMY_KEY, *ESTIMATE_COLUMNS, *BAND_COLUMNS
    )


@job
def staff_control_projection(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Estimate impulse responses using staff forecasts to control for the central bank's private information.

    Fits with too few months are kept with null estimates.
    """
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    staff_df = staff_controls(
        *read_tables(spark, data_dir, "landed_files", "staff_forecasts", optional=True)
    )
    spec = ProjectionSpec(**settings)
    months = join_on_keys(
        build_outcome_months(macro),
        ECONOMY_MONTH_KEY,
        aggregate_events_by_month(prepared_events, STAFF_CONTROLS),
        staff_df,
    )
    terms = build_shock_terms(
        spec, controls=double_array(EVENT_OVERRIDES[name] for name in STAFF_CONTROLS)
    )
    return fit_outcome_projections(
        build_shock_calendar(months, prepared_events), terms, spec
    ).select(*ECONOMY_KEY, *ESTIMATE_COLUMNS, *BAND_COLUMNS)


@job
def two_factor_projection(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Estimate impulse responses to both futures-curve factors in one joint fit."""
    macro, prepared_events, futures_curve = read_tables(
        spark, data_dir, "macro_months", "prepared_events", "futures_curve"
    )
    spec = ProjectionSpec(**settings)
    events = with_curve_factors(
        deduplicate_announcements(prepared_events, ["main"]), futures_curve
    ).where(all_not_null(FACTORS))
    months = join_on_keys(
        build_outcome_months(macro),
        ECONOMY_MONTH_KEY,
        aggregate_monthly_shock(events, double_array(FACTORS)),
    )
    lag_exprs = ", ".join(
        [
            double_array([]),
            *event_lags("shock", spec.shock_lags, ECONOMY_KEY, "month_no"),
        ]
    )
    fits = fit_outcome_projections(
        months, {"regressors": "shock", "controls": f"concat({lag_exprs})"}, spec
    )
    factor_expr = constant_at(FACTORS, "regressor_no")
    return fits.where(IS_DETERMINED).selectExpr(
        *ECONOMY_KEY, f"{factor_expr} AS factor", *ESTIMATE_COLUMNS, *BAND_COLUMNS
    )


@job
def whitened_projection(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Estimate impulse responses controlling for market news and lagged shock innovations in one joint fit.

    An innovation is the residual from regressing the shock on market news. Partialling out sequentially would be
    biased, because the earliest months drop out of the sample between steps.
    """
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    spec = ProjectionSpec(**settings)
    months = build_shock_calendar(
        build_outcome_months(macro), prepared_events, details=MARKET_CONTROLS
    )
    masked_df = months.selectExpr(
        *_MONTH_COLUMNS,
        f"if({SampleSpec().includes}, shock, NULL) AS shock",
        *MARKET_CONTROLS,
    )
    fitted_df = with_fitted_values(
        masked_df,
        ECONOMY_KEY,
        "month_no",
        "shock",
        double_array([INTERCEPT, *MARKET_CONTROLS]),
    )
    innovation_lags = event_lags(
        "shock - predicted", spec.shock_lags, ECONOMY_KEY, "month_no"
    )
    terms = {
        "regressors": double_array(["shock"]),
        "controls": double_array([*MARKET_CONTROLS, *innovation_lags]),
    }
    return (
        fit_outcome_projections(fitted_df, terms, spec)
        .where(IS_DETERMINED)
        .select(*ECONOMY_KEY, *ESTIMATE_COLUMNS, *BAND_COLUMNS)
    )


@job
def projection_sample_sweep(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Estimate the default impulse responses for all sixteen combinations of the four sample options.

    Only ``impute_zeros`` changes the design matrix. The other options are passed as per-row flags to avoid shuffling a
    copy of each row for every combination.
    """
    macro, prepared_events = read_tables(
        spark, data_dir, "macro_months", "prepared_events"
    )
    spec = ProjectionSpec(**settings)
    samples = [
        SampleSpec(**dict(zip(_SAMPLE_FLAGS, values)))
        for values in product([False, True], repeat=len(_SAMPLE_FLAGS))
    ]
    designs = {impute: build_shock_terms(spec, impute) for impute in (False, True)}
    months = build_shock_calendar(build_outcome_months(macro), prepared_events)
    variants = derive_and_unpivot(
        months, [*_MONTH_COLUMNS, "unscheduled"], ["impute_zeros"], designs
    )
    terms = {"regressors": "regressors", "controls": "controls"}
    fits = fit_outcome_projections(
        variants, terms, spec, samples, by=[*ECONOMY_KEY, "impute_zeros"]
    ).where(IS_DETERMINED)
    flag_exprs = {
        name: constant_at([getattr(sample, name) for sample in samples], "sample_no")
        for name in _SAMPLE_FLAGS
    }
    return fits.selectExpr(
        *ECONOMY_KEY, *alias_expressions(flag_exprs), "impute_zeros", *ESTIMATE_COLUMNS
    )
