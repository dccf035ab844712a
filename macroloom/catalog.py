"""Column groups, series definitions and default settings shared across jobs."""

from collections.abc import Mapping
from typing import NamedTuple

ECONOMY_KEY = ("economy_id",)
ECONOMY_MONTH_KEY = ("economy_id", "month_no")
ECONOMY_EVENT_KEY = ("economy_id", "event_date")

# Economy id assigned to tables that have no economy column.
DEFAULT_ECONOMY_ID = 1

# Horizons of a forecast vector, in quarters ahead; 0 is the current quarter.
FORECAST_HORIZONS = range(5)

# Employment and financial market controls observed before an announcement.
MARKET_CONTROLS = ("nfp_surp", "nfp_12m", "sp500_3m", "slope_3m", "bcom_3m", "tr_skew")

# Policy rate, bond premium, one-year yield and eight monthly changes.
MACRO_CONTROLS = (
    "ffr",
    "ebp",
    "gs1",
    "dgdp",
    "dunemp",
    "dlip",
    "dlcpi",
    "dlpce",
    "dlsent",
    "dlnas",
    "dlmpu",
)

# Unemployment rate, two price indexes and the production index.
MACRO_LEVELS = ("unrate", "cpiaucsl", "pcepi", "indpro")

# Staff control -> (forecast sheet, cell): levels and revisions of growth and inflation, and current unemployment.
STAFF_CONTROLS = {
    **{
        f"{prefix}{sheet.lower()}{horizon}": (sheet, f"{prefix}{horizon}")
        for sheet in ("gRGDP", "gPGDP")
        for prefix, horizons in (
            ("", ("b1", "f0", "f1", "f2", "f3")),
            ("d", ("b1", "f0", "f1", "f2")),
        )
        for horizon in horizons
    },
    "unempf0": ("UNEMP", "f0"),
}

# Surprises in short-rate futures around an announcement.
FUTURES_SURPRISES = (
    "mp1",
    "mp2",
    *(f"ff{n}" for n in range(1, 7)),
    *(f"ed{n}" for n in range(1, 9)),
)

# Market moves around an announcement. A breakeven is a nominal yield minus the real yield of the same maturity.
NOMINAL_YIELDS = ("ust3m", "ust6m", "ust2y", "ust5y", "ust10y", "ust30y")
REAL_YIELDS = ("tips5y", "tips10y", "tips30y")
RETURNS = ("sp500", "usdjpy")
BREAKEVENS = {
    f"bei{term}": (f"ust{term}", f"tips{term}") for term in ("5y", "10y", "30y")
}
MARKET_MOVES = (*NOMINAL_YIELDS, *REAL_YIELDS, *BREAKEVENS, *RETURNS)

# Monthly outcome -> macro column. Indexes are transformed to 100 * log, so differences are approximate percent changes.
OUTCOMES = {
    "unrate": "unrate",
    "cpi": "cpiaucsl",
    "pce": "pcepi",
    "ip": "indpro",
    "ffr": "ffr",
    "ebp": "ebp",
}
LOG_OUTCOMES = ("cpi", "pce", "ip")

# Overnight, three-month, one-year and two-year rates.
DAILY_RATES = ("rate_ffr", "rate_3m", "rate_1y", "rate_2y")

# Endogenous variables and exogenous controls of the monthly vector autoregression (VAR).
VAR_OUTCOMES = ("var_y2", "var_logcpi", "var_logip", "var_ebp")
VAR_CONTROLS = tuple(f"varctl_{name}" for name in MARKET_CONTROLS)

# Consensus forecast series, and the shock series that the data provider delivers with them.
CONSENSUS_SERIES = ("bcff", "bcei", "combined")
CONSENSUS_SHOCKS = (
    "mp1",
    "ff4",
    "ed4",
    "mps",
    "mp1_std",
    "ff4_std",
    "ed4_std",
    "mps_std",
)

# Default impulse response settings.
HORIZON = 24
SHOCK_LAGS = 8
WHITENING_LAGS = 8
OUTCOME_LAGS = 12
MACRO_LAGS = 12
CONFIDENCE = 0.9
SAMPLE_YEARS = (1993, 2025)
PANDEMIC_MONTHS = ((2020, 3), (2021, 3))

# Scaled responses are normalized to a shock that moves the policy rate, or two-year yield, by this many basis points.
POLICY_MOVE_BP = 50
YIELD_MOVE_BP = 10

# First year of the forecast-gap studies.
GAP_FIRST_YEAR = 1988


class RevisionVariable(NamedTuple):
    """A forecast variable supplied as precomputed revisions. Only changes exceeding ``tolerance`` count as revisions."""

    name: str
    tolerance: float
    cells: Mapping[str, str]


# This horizon holds the previous quarter's nowcast error instead of a revision.
ERROR_HORIZON = "h-1"

# Horizon -> response column. The digits in the column names are not the horizons.
CPI = RevisionVariable(
    name="cpi",
    tolerance=0.0,
    cells={
        "h-1": "rcpi_0",
        "h0": "rcpi_1",
        "h1": "rcpi_2",
        "h2": "rcpi_3",
        "h3": "rcpi_4",
        "B": "rcpi_b",
        "C": "rcpi_c",
        "5Y": "rcpi_5y",
        "10Y": "rcpi_10y",
    },
)
GDP = RevisionVariable(
    name="gdp",
    tolerance=0.05,
    cells={
        "h-1": "rrgdp0",
        "h0": "rrgdp2",
        "h1": "rrgdp3",
        "h2": "rrgdp4",
        "h3": "rrgdp5",
        "B": "rrgdpb",
        "C": "rrgdpc",
        "D": "rrgdpd",
        "10Y": "rrgdp10",
    },
)
REVISION_VARIABLES = (CPI, GDP)
