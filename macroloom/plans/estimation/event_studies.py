"""Per-economy event-study regressions for the predictability and market impact of announcement surprises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    BREAKEVENS,
    CONFIDENCE,
    DAILY_RATES,
    ECONOMY_KEY,
    ECONOMY_EVENT_KEY,
    MARKET_CONTROLS,
    NOMINAL_YIELDS,
    RETURNS,
)
from macroloom.functions.nested import double_array
from macroloom.functions.sql import constant_at, over
from macroloom.operators.regression import (
    INTERCEPT,
    confidence_band,
    fit_series,
    with_fitted_values,
    fit_simple_regressions,
)
from macroloom.operators.reshape import with_columns, unpivot
from macroloom.operators.timeseries import as_of_join
from macroloom.plans.rates.daily import aligned_rates, daily_rates
from macroloom.plans.shocks.announcements import deduplicate_announcements
from macroloom.plans.shocks.event_table import with_policy_shock, with_raw_terms
from macroloom.plans.shocks.monthly import HEADLINE_SHOCKS
from macroloom.plans.shocks.policy_component import FUTURES
from macroloom.registry import job
from macroloom.sources.tables import read_table, read_tables

ASSETS = (*NOMINAL_YIELDS, *BREAKEVENS, *RETURNS, *(f"jk_ed{n}" for n in range(2, 9)))

WINDOW_DAYS = (0, 1, 7, 30)
# Maximum age of an observation that is forward-filled to a day with no data.
MAX_STALENESS_DAYS = 7
MIN_WINDOW_EVENTS = 3

_MARKET_CONTROL_TERMS = (INTERCEPT, *MARKET_CONTROLS)


def estimate_asset_responses(
    events: DataFrame, assets: Sequence[str] = ASSETS, confidence: float = CONFIDENCE
) -> DataFrame:
    """Estimate each asset's same-day response to ``mp1`` with market controls, on events with data for that asset."""
    fits = fit_series(
        events,
        ECONOMY_KEY,
        "event_date",
        double_array(assets),
        double_array(["mp1"]),
        double_array(_MARKET_CONTROL_TERMS),
    )
    asset_expr = constant_at(assets, "response_no")
    estimates = fits.where("beta IS NOT NULL").selectExpr(
        *ECONOMY_KEY, f"{asset_expr} AS asset", "n", "k", "beta", "se"
    )
    return with_columns(estimates, confidence_band(confidence))


def compute_window_responses(
    events: DataFrame, rates_df: DataFrame, offsets: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute each daily rate's change from just before an event to ``offset_days`` after it, keeping event columns.

    Both endpoints use the latest observation within ``MAX_STALENESS_DAYS``. Staleness of the pre-event observation is
    measured from the event date, and the post-event observation must not predate the event.
    """
    offsets_df = with_columns(
        events, {"offset_days": f"explode(array(-1, {', '.join(map(str, offsets))}))"}
    )
    lookup_df = with_columns(
        offsets_df, {"obs_date": "date_add(event_date, offset_days)"}
    )
    rate_columns = {
        rate: {"after_date": f"{rate}_date", "value": rate} for rate in DAILY_RATES
    }
    matched_df = unpivot(
        as_of_join(lookup_df, rates_df, ECONOMY_KEY, "obs_date", DAILY_RATES),
        lookup_df.columns,
        ["rate"],
        rate_columns,
    )
    recent_df = matched_df.where(
        f"datediff(greatest(obs_date, event_date), after_date) <= {MAX_STALENESS_DAYS}"
    )
    pre_event_expr = f"max(if(offset_days < 0, struct(after_date, value), NULL)) {over([*ECONOMY_EVENT_KEY, 'rate'])}"
    event_windows = with_columns(recent_df, {"eve": pre_event_expr}).where(
        "eve IS NOT NULL AND after_date >= event_date"
    )
    return event_windows.selectExpr(
        *events.columns,
        "rate",
        "offset_days",
        "eve.after_date AS before_date",
        "after_date",
        "value - eve.value AS rate_change",
    )


@job
def shock_predictability_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress announcement surprises on prior employment and market news, with robust standard errors."""
    events = deduplicate_announcements(
        read_table(spark, data_dir, "prepared_events"),
        [*HEADLINE_SHOCKS, *MARKET_CONTROLS],
    )
    fits = fit_series(
        events,
        ECONOMY_KEY,
        "event_date",
        double_array(HEADLINE_SHOCKS),
        double_array(_MARKET_CONTROL_TERMS),
        double_array([]),
    )
    return fits.where("r2 IS NOT NULL").selectExpr(
        *ECONOMY_KEY,
        f"{constant_at(HEADLINE_SHOCKS, 'response_no')} AS shock",
        f"{constant_at(['intercept', *MARKET_CONTROLS], 'regressor_no')} AS term",
        "n",
        "beta",
        "se",
        "r2",
    )


@job
def orthogonalized_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the policy shock ``bs`` into the part predicted by prior employment and market news, and the residual."""
    prepared_events = read_table(spark, data_dir, "prepared_events")
    side_series = read_table(spark, data_dir, "side_series", optional=True)
    events = with_policy_shock(
        deduplicate_announcements(
            prepared_events, ["mps", "bs", *FUTURES, *MARKET_CONTROLS]
        ),
        prepared_events,
        side_series,
    )
    input_df = events.select(*ECONOMY_EVENT_KEY, "bs", *MARKET_CONTROLS)
    fitted_df = with_fitted_values(
        input_df, ECONOMY_KEY, "event_date", "bs", double_array(_MARKET_CONTROL_TERMS)
    )
    masked_df = with_columns(
        fitted_df,
        {"predicted": f"if(n_fit > {len(_MARKET_CONTROL_TERMS)}, predicted, NULL)"},
    )
    return masked_df.selectExpr(
        *ECONOMY_EVENT_KEY, "n_fit", "bs", "predicted", "bs - predicted AS residual"
    )


@job
def asset_response_table(
    spark: SparkSession, data_dir: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Estimate same-day responses of yields, breakevens, stocks, the exchange rate and futures to a policy surprise."""
    input_columns = ["mp1", *NOMINAL_YIELDS, *BREAKEVENS, *RETURNS, *MARKET_CONTROLS]
    events = deduplicate_announcements(
        read_table(spark, data_dir, "prepared_events"), input_columns
    )
    raw_events = read_table(spark, data_dir, "raw_events", optional=True)
    return estimate_asset_responses(
        with_raw_terms(events, raw_events), confidence=confidence
    )


@job
def daily_window_responses(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Compute the change in the four daily rates from just before each announcement to each day offset after it."""
    prepared_events, landed_files = read_tables(
        spark, data_dir, "prepared_events", "landed_files"
    )
    events = deduplicate_announcements(prepared_events, []).select(*ECONOMY_EVENT_KEY)
    return compute_window_responses(
        events, daily_rates(aligned_rates(landed_files)), offsets
    )


@job
def daily_rate_projection(
    spark: SparkSession,
    data_dir: str,
    offsets: Sequence[int] = WINDOW_DAYS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate the response of the daily rates to a policy surprise at each day offset after announcements."""
    prepared_events, landed_files = read_tables(
        spark, data_dir, "prepared_events", "landed_files"
    )
    events = (
        deduplicate_announcements(prepared_events, ["mp1"])
        .select(*ECONOMY_EVENT_KEY, "mp1")
        .where("mp1 IS NOT NULL")
    )
    rate_changes = compute_window_responses(
        events, daily_rates(aligned_rates(landed_files)), offsets
    )
    group_keys = [*ECONOMY_KEY, "rate", "offset_days"]
    fits = fit_simple_regressions(
        rate_changes.select(*group_keys, "mp1", "rate_change"),
        group_keys,
        [],
        {(): {"x": "mp1", "y": "rate_change"}},
    )
    valid_fits = fits.where(f"n >= {MIN_WINDOW_EVENTS} AND x_range > 0")
    return with_columns(
        valid_fits.select(*group_keys, "n", "beta", "se"), confidence_band(confidence)
    )
