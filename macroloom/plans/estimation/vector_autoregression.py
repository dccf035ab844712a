"""Per-economy monthly vector autoregressions (VARs), instrumenting the policy shock with the announcement surprise."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    ECONOMY_KEY,
    ECONOMY_MONTH_KEY,
    HORIZON,
    SAMPLE_YEARS,
    VAR_CONTROLS,
    VAR_OUTCOMES,
)
from macroloom.functions.sql import constant_at
from macroloom.operators.autoregression import (
    Autoregression,
    fit_autoregression,
    estimate_proxy_responses,
)
from macroloom.operators.partitioning import scratch_tables
from macroloom.operators.reshape import unpivot
from macroloom.plans.estimation.sample import SampleSpec, build_shock_calendar
from macroloom.plans.estimation.shock_series import (
    MANDATORY_CONTROLS,
    SINGLE_SHOCKS,
    catalogued,
    read_shock_events,
    with_monthly_shocks,
)
from macroloom.plans.monthly.macro import read_macro_outcomes
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table

LAGS = 12
BOOTSTRAP_DRAWS = 1000
BOOTSTRAP_CONFIDENCE = 0.95

MODELS = Table("models")
UNFITTED_ECONOMIES = Table("unfitted_economies")
RESPONSES = Table("responses")

SPEC_FLAGS = ("include_zlb", "include_covid", "with_controls")
_INSTRUMENTS = {"mp1": "shock"}


def build_monthly_var_model(lags: int = LAGS) -> Autoregression:
    """Build the four-variable VAR. Zero-lower-bound months are included because the two-year yield still varies."""
    return Autoregression(
        VAR_OUTCOMES, VAR_CONTROLS, lags, SampleSpec(include_zlb=True).includes
    )


def explode_coefficients(fits: DataFrame, model: Autoregression) -> DataFrame:
    """Explode the fitted models into one row per equation and regressor."""
    equations = fits.where("status = 'fitted'").selectExpr(
        "*", "posexplode(coefficients) AS (equation_no, betas)"
    )
    terms = equations.selectExpr("*", "posexplode(betas) AS (term_no, beta)").where(
        "beta IS NOT NULL"
    )
    term_names, term_lags = zip(*model.terms)
    return terms.selectExpr(
        *ECONOMY_KEY,
        f"{constant_at(model.variables, 'equation_no')} AS equation",
        f"{constant_at(term_names, 'term_no')} AS term",
        f"{constant_at(term_lags, 'term_no')} AS lag_months",
        "n",
        "k",
        "beta",
        "residual_variances[equation_no] AS resid_var",
    )


@job
def varx_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, lags: int = LAGS
) -> DataFrame:
    """Fit and store each economy's vector autoregression, and report the economies that can't be fitted."""
    model = build_monthly_var_model(lags)
    months = read_macro_outcomes(spark, data_dir)
    with OutputFolder(spark, output_dir).new_version() as version:
        fits = version.replace(
            MODELS, fit_autoregression(months, ECONOMY_KEY, "month_no", model)
        )
        version.replace(
            UNFITTED_ECONOMIES,
            fits.where("status != 'fitted'").select(*ECONOMY_KEY, "status", "n", "k"),
        )
    return explode_coefficients(fits, model)


@job
def proxy_var_irf(
    spark: SparkSession, data_dir: str, lags: int = LAGS, horizon: int = HORIZON
) -> DataFrame:
    """Estimate responses to a policy shock that raises the two-year yield by one point, with the first-stage F."""
    months = _read_instrumented_months(spark, data_dir)
    responses = estimate_proxy_responses(
        months,
        ECONOMY_KEY,
        "month_no",
        build_monthly_var_model(lags),
        _INSTRUMENTS,
        horizon,
    )
    return responses.select(
        *ECONOMY_KEY, "variable", "h", "n_instrument", "response", "first_stage_f"
    )


@job
def proxy_var_bootstrap_bands(
    spark: SparkSession,
    data_dir: str,
    lags: int = LAGS,
    horizon: int = HORIZON,
    draws: int = BOOTSTRAP_DRAWS,
    confidence: float = BOOTSTRAP_CONFIDENCE,
) -> DataFrame:
    """Compute wild-bootstrap confidence bands for the proxy VAR impulse responses.

    Flipping the signs of the residuals and the instrument together understates the uncertainty of the impact response
    (Jentsch and Lunsford 2019), so the bands are too narrow at short horizons.
    """
    months = _read_instrumented_months(spark, data_dir)
    model = build_monthly_var_model(lags)
    responses = estimate_proxy_responses(
        months, ECONOMY_KEY, "month_no", model, _INSTRUMENTS, horizon, draws, confidence
    )
    return responses.select(*ECONOMY_KEY, "variable", "h", "response", "lo", "hi")


@job
def configured_proxy_var(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instruments: str | Sequence[str] = SINGLE_SHOCKS,
    years: tuple[int, int] = SAMPLE_YEARS,
    include_zlb: bool | None = None,
    include_covid: bool | None = None,
    with_controls: bool | None = None,
    lags: int = LAGS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Estimate proxy VAR responses for any catalogued shocks, samples and controls, and report failed fits.

    A flag left as ``None`` is run with both values. Each combination is fitted once and reused for all instruments.
    """
    shocks = catalogued(instruments, SINGLE_SHOCKS)
    group_keys = [*ECONOMY_KEY, *SPEC_FLAGS]
    flag_choices = (
        [False, True] if flag is None else [flag]
        for flag in (include_zlb, include_covid, with_controls)
    )
    samples = {
        flags: {"usable": SampleSpec(years, *flags[:2]).includes}
        for flags in product(*flag_choices)
    }
    model = Autoregression(
        VAR_OUTCOMES,
        [_null_unless_with_controls(name) for name in VAR_CONTROLS],
        lags,
        "usable",
    )
    shock_columns = {name: f"{name}_0" for name in shocks}
    proxies = {
        name: (
            _null_unless_with_controls(column) if name in MANDATORY_CONTROLS else column
        )
        for name, column in shock_columns.items()
    }
    wide_df = with_monthly_shocks(
        read_macro_outcomes(spark, data_dir),
        read_shock_events(spark, data_dir, shocks),
        shocks,
    )
    with scratch_tables(spark) as materialize, OutputFolder(
        spark, output_dir
    ).new_version() as version:
        months = materialize(
            wide_df.select(
                *ECONOMY_MONTH_KEY,
                "zlb",
                *VAR_OUTCOMES,
                *VAR_CONTROLS,
                *shock_columns.values(),
            )
        )
        variants = unpivot(months, months.columns, SPEC_FLAGS, samples)
        results = materialize(
            estimate_proxy_responses(
                variants,
                group_keys,
                "month_no",
                model,
                proxies,
                horizon,
                keep_unfitted=True,
            )
        )
        tables = {
            RESPONSES: results.where("status = 'fitted'").drop("status", "lo", "hi"),
            UNFITTED_ECONOMIES: results.where("status != 'fitted'").select(
                *group_keys, "status", "n", "k"
            ),
        }
        responses, _ = version.replace_all(tables)
    return responses


def _null_unless_with_controls(expr: str) -> str:
    return f"if(with_controls, {expr}, NULL)"


def _read_instrumented_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_shock_calendar(
        read_macro_outcomes(spark, data_dir),
        read_table(spark, data_dir, "prepared_events"),
    )
