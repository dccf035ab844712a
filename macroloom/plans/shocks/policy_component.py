"""The policy shock: the first principal component of four standardized futures surprises.

The component is divided by the slope from regressing the longest contract on it, which also cancels its arbitrary sign.
The three variants differ only in the rows used for fitting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY, ECONOMY_EVENT_KEY, MARKET_CONTROLS
from macroloom.functions.dates import format_month_label, month_number_from_date
from macroloom.functions.nested import record
from macroloom.functions.numbers import finite, rounded
from macroloom.functions.sql import apply_to_columns, literal, alias_expressions
from macroloom.operators.components import (
    component_score,
    compute_moments,
    pool_moments,
    fit_principal_components,
)
from macroloom.operators.partitioning import skew_join
from macroloom.operators.reshape import with_columns
from macroloom.plans.shocks.announcements import (
    EXTERNAL_SHOCKS,
    filter_dated_lines,
    pivot_external_shocks,
    parse_raw_lines,
)
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

FUTURES = ("ed1", "ed2", "ed3", "ed4")
ANCHOR_INDEX = FUTURES.index("ed4")
SHOCK_UNIT = 0.01
MIN_FIT_LINES = 4
MIN_FUTURES_SD = 1e-12

# On standardized data, the anchor's slope on the component is its standard deviation times its loading.
_ANCHOR_SLOPE = f"sd[{ANCHOR_INDEX}] * loadings[0][{ANCHOR_INDEX}]"
SCORE_EXPR = f"try_divide({literal(SHOCK_UNIT)} * {component_score(FUTURES, 'loadings[0]')}, {_ANCHOR_SLOPE})"
GUARDED_SCORE_EXPR = f"if(n >= {MIN_FIT_LINES} AND array_min(sd) >= {literal(MIN_FUTURES_SD)}, {SCORE_EXPR}, NULL)"


def fit_prepared_shock_model(
    prepared_events: DataFrame,
    side_series: DataFrame,
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit one model per economy on all complete prepared rows, including superseded duplicates.

    Each row is weighted by its number of external shock match combinations, which are counted rather than materialized.
    ``flags`` maps names to conditions; the model reports whether any dated row in the economy satisfies each one.
    """
    flags = flags or {}
    events = filter_dated_lines(prepared_events).selectExpr(
        *ECONOMY_EVENT_KEY,
        *alias_expressions(apply_to_columns(finite, FUTURES)),
        *alias_expressions(flags),
    )
    with_match_counts = skew_join(
        events, pivot_external_shocks(side_series, "count(1)"), ECONOMY_EVENT_KEY
    )
    weighted = with_columns(
        with_match_counts,
        {"weight": " * ".join(f"greatest({name}, 1)" for name in EXTERNAL_SHOCKS)},
    )
    partial_moments = with_columns(
        compute_moments(weighted, [*ECONOMY_KEY, "weight"], FUTURES, flags=flags),
        {"n": "n * weight"},
    )
    pooled_moments = pool_moments(
        partial_moments, ECONOMY_KEY, "weight", "ROWS UNBOUNDED PRECEDING", flags
    ).where("is_last_part")
    return fit_principal_components(
        pooled_moments, ECONOMY_KEY, len(FUTURES), standardize=True, flags=flags
    )


def score_prepared_shocks(
    prepared_events: DataFrame, side_series: DataFrame
) -> DataFrame:
    """Score every dated prepared row. The score is null if the economy has too few rows or a zero-variance contract."""
    events = filter_dated_lines(prepared_events).selectExpr(
        "line_id",
        *ECONOMY_EVENT_KEY,
        *alias_expressions(apply_to_columns(finite, FUTURES)),
    )
    with_model = skew_join(
        events, fit_prepared_shock_model(prepared_events, side_series), ECONOMY_KEY
    )
    return with_model.selectExpr(
        "line_id", *ECONOMY_EVENT_KEY, "n AS n_fit", f"{GUARDED_SCORE_EXPR} AS score"
    )


def compute_event_shocks(raw_events: DataFrame) -> DataFrame:
    """Convert raw announcements to published shocks. ``mps`` is fitted on the main events and applied to all events."""
    events = parse_raw_lines(
        raw_events, ["unscheduled", "main", "mp1", "ff4", *FUTURES, *MARKET_CONTROLS]
    )
    moments = compute_moments(events, ECONOMY_KEY, FUTURES, fit="main = 1")
    model = fit_principal_components(
        moments, ECONOMY_KEY, len(FUTURES), standardize=True
    )
    return with_columns(
        skew_join(events, model, ECONOMY_KEY), {"mps": SCORE_EXPR}
    ).selectExpr(
        "line_id",
        *ECONOMY_EVENT_KEY,
        f"{format_month_label(month_number_from_date('event_date'))} AS month",
        "int(unscheduled = 0) AS scheduled",
        "try_cast(main AS int) AS main",
        *alias_expressions(
            apply_to_columns(rounded, ["mp1", "ff4", "ed4", "mps", *MARKET_CONTROLS])
        ),
    )


def nest_controls(shocks: DataFrame) -> DataFrame:
    """Nest the market control columns from :func:`compute_event_shocks` in an ``rtn`` struct."""
    return with_columns(shocks, {"rtn": record(MARKET_CONTROLS)}).drop(*MARKET_CONTROLS)


def unnest_controls(records: DataFrame) -> DataFrame:
    """Flatten the ``rtn`` struct into top-level columns, reversing :func:`nest_controls`."""
    return records.select("*", "rtn.*").drop("rtn")


def compute_expanding_shock_scores(raw_events: DataFrame) -> DataFrame:
    """Score each raw row with a model fitted on the main events of all prior years.

    Moments are computed once per year and pooled over an expanding window, which avoids rescanning rows for each later year.
    """
    economy_year_key = [*ECONOMY_KEY, "year"]
    events = with_columns(
        parse_raw_lines(raw_events, ["main", *FUTURES]), {"year": "year(event_date)"}
    )
    yearly_moments = compute_moments(events, economy_year_key, FUTURES, fit="main = 1")
    prior_moments = pool_moments(
        yearly_moments,
        ECONOMY_KEY,
        "year",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    models = fit_principal_components(
        prior_moments, economy_year_key, len(FUTURES), standardize=True
    )
    return skew_join(events, models, economy_year_key).selectExpr(
        "line_id",
        *ECONOMY_EVENT_KEY,
        "n AS n_fit",
        f"if(n >= {MIN_FIT_LINES}, {SCORE_EXPR}, NULL) AS score",
    )


@job
def policy_shock_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prepared announcement's policy shock from four standardized futures surprises."""
    return score_prepared_shocks(
        *read_tables(spark, data_dir, "prepared_events", "side_series")
    )


@job
def event_shocks_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw announcements into typed shocks, with a component fitted on the main events and applied to all events."""
    return compute_event_shocks(read_table(spark, data_dir, "raw_events"))


@job
def event_shock_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed shocks with the market controls nested in a struct, matching the published snapshot schema."""
    return nest_controls(event_shocks_build(spark, data_dir))


@job
def out_of_sample_shock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score policy shocks with a component fitted on prior years only, to avoid look-ahead bias."""
    return compute_expanding_shock_scores(read_table(spark, data_dir, "raw_events"))
