"""Build monthly records from the three consensus series."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import (
    CONSENSUS_SERIES,
    CONSENSUS_SHOCKS,
    ECONOMY_KEY,
    ECONOMY_MONTH_KEY,
    MACRO_CONTROLS,
    MARKET_CONTROLS,
)
from macroloom.functions.dates import (
    is_month_label,
    format_month_label,
    parse_month_label,
    year_from_month_number,
)
from macroloom.functions.nested import horizon_vector, record, sparse_map, unless_blank
from macroloom.functions.numbers import finite, rounded
from macroloom.functions.sql import (
    apply_to_columns,
    literal,
    alias_expressions,
    is_in,
    over,
)
from macroloom.operators.partitioning import repartition_small_input
from macroloom.operators.precedence import keep_first
from macroloom.operators.reshape import aggregate, with_columns, join_on_keys
from macroloom.plans.monthly.macro import (
    build_macro_calendar,
    pivot_monthly_side_series,
)
from macroloom.plans.shocks.curve_factors import FACTORS
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import read_table, read_tables

# The source series for each month's flags, controls and staff forecasts, and the only series that covers unemployment.
PRIMARY_SERIES = "bcff"
UNEMPLOYMENT_SERIES = "bcei"

# Forecast variable -> column prefix for the staff-consensus gap, the consensus level and the staff level.
GAP_PREFIXES = {"cpi": "dp_", "rgdp": "dg_", "ffr": "df_", "un": "du_"}
LEVEL_PREFIXES = {"cpi": "cpi_", "rgdp": "rgdp_", "ffr": "ff_", "un": "un_"}
STAFF_PREFIXES = {"cpi": "gpcpif", "rgdp": "grgdpf", "un": "unempf", "ffr": "ffr"}

GAP_VECTORS = {
    f"cbi_{variable}": horizon_vector(prefix)
    for variable, prefix in GAP_PREFIXES.items()
}
LEVEL_VECTORS = {
    f"raw_{variable}": horizon_vector(prefix)
    for variable, prefix in LEVEL_PREFIXES.items()
}
STAFF_VECTORS = {
    f"staff_{variable}": horizon_vector(prefix)
    for variable, prefix in STAFF_PREFIXES.items()
}

# Published keys and flags for each month. nzlb (above the zero lower bound) is true unless the primary series has 0.
MONTH_HEADER_COLUMNS = {
    "month": format_month_label("month_no"),
    "year": year_from_month_number("month_no"),
    "nzlb": "nzlb IS DISTINCT FROM 0",
    "scheduled": "possible = 1",
}

_SERIES_COLUMNS = (*GAP_VECTORS, *LEVEL_VECTORS, *CONSENSUS_SHOCKS)
_MONTH_COLUMNS = (*MARKET_CONTROLS, *STAFF_VECTORS, *MACRO_CONTROLS, *FACTORS)

_HAS_NOWCAST = f"{finite('rgdp_0')} IS NOT NULL"

CONSENSUS_EXPORT = Table("consensus", "csv", partition_by=("series",))


def with_month_no(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid ``ym`` and parse it into ``month_no``."""
    return with_columns(
        df.where(is_month_label("ym")), {"month_no": parse_month_label("ym")}
    )


def get_series_months(
    consensus: DataFrame, series: Iterable[str], columns: Mapping[str, str]
) -> DataFrame:
    """Deduplicate by economy, month and series, keeping the first row with a current-quarter growth forecast."""
    valid_df = with_month_no(
        consensus.where(f"{is_in('series', series)} AND {_HAS_NOWCAST}")
    )
    return keep_first(
        repartition_small_input(valid_df, ECONOMY_MONTH_KEY),
        [*ECONOMY_MONTH_KEY, "series"],
        "line_id",
        columns,
    )


def get_primary_series_months(
    consensus: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per economy and month from the primary series."""
    return get_series_months(consensus, [PRIMARY_SERIES], columns).drop("series")


def copy_from_donor_series(
    df: DataFrame, donor_by_column: Mapping[str, str]
) -> DataFrame:
    """Overwrite each column in ``donor_by_column`` with its donor series' value for the same economy and month."""
    donor_exprs = {
        column: f"first(if(series = {literal(donor)}, {column}, NULL), true) {over(ECONOMY_MONTH_KEY)}"
        for column, donor in donor_by_column.items()
    }
    return with_columns(df, donor_exprs)


def build_consensus_months(
    consensus: DataFrame, macro: DataFrame, side_series: DataFrame
) -> DataFrame:
    """Build one flat row per economy, ``month_no`` and series, with five-decimal values and five-horizon vectors."""
    series_exprs = {
        **GAP_VECTORS,
        **LEVEL_VECTORS,
        **apply_to_columns(rounded, CONSENSUS_SHOCKS),
    }
    primary_exprs = {
        "nzlb": "nzlb",
        "possible": "possible",
        **apply_to_columns(rounded, MARKET_CONTROLS),
        **STAFF_VECTORS,
    }
    donor_by_column = {
        **dict.fromkeys(primary_exprs, PRIMARY_SERIES),
        **dict.fromkeys(["cbi_un", "raw_un"], UNEMPLOYMENT_SERIES),
    }
    joined_df = join_on_keys(
        copy_from_donor_series(
            get_series_months(
                consensus, CONSENSUS_SERIES, {**series_exprs, **primary_exprs}
            ),
            donor_by_column,
        ),
        ECONOMY_MONTH_KEY,
        build_macro_calendar(macro, MACRO_CONTROLS),
        pivot_monthly_side_series(
            side_series, {factor: factor for factor in FACTORS}, pick="min_by"
        ),
    )
    output_exprs = {
        **MONTH_HEADER_COLUMNS,
        **apply_to_columns(unless_blank, [*GAP_VECTORS, *LEVEL_VECTORS]),
        **apply_to_columns(rounded, [*MACRO_CONTROLS, *FACTORS]),
    }
    columns = (
        *ECONOMY_MONTH_KEY,
        "month",
        "series",
        "year",
        "nzlb",
        "scheduled",
        *_SERIES_COLUMNS,
        *_MONTH_COLUMNS,
    )
    return joined_df.selectExpr(
        *alias_expressions({name: output_exprs.get(name, name) for name in columns})
    )


def nest_month_records(flat_df: DataFrame) -> DataFrame:
    """Nest the output of :func:`build_consensus_months` into one record per month, with a map of available series."""
    series_struct = record(
        {
            "cbi": sparse_map(
                {variable: f"cbi_{variable}" for variable in GAP_PREFIXES}
            ),
            "raw": sparse_map(
                {variable: f"raw_{variable}" for variable in LEVEL_PREFIXES}
            ),
            "shocks": record(CONSENSUS_SHOCKS),
        }
    )
    shared_struct = record(
        {
            **{name: name for name in MONTH_HEADER_COLUMNS},
            "shocks": record(FACTORS),
            "rtn": record(MARKET_CONTROLS),
            "fred": record(MACRO_CONTROLS),
            "gbraw": record(
                {variable: f"staff_{variable}" for variable in STAFF_PREFIXES}
            ),
        }
    )
    nested_df = flat_df.selectExpr(
        *ECONOMY_MONTH_KEY,
        "series",
        f"{shared_struct} AS shared",
        f"{series_struct} AS entry",
    )
    series_aggs = {
        name: f"first(entry) FILTER (WHERE series = {literal(name)})"
        for name in CONSENSUS_SERIES
    }
    months = aggregate(
        nested_df, ECONOMY_MONTH_KEY, {"shared": "first(shared)", **series_aggs}
    )
    return months.selectExpr(
        *ECONOMY_KEY,
        "shared.*",
        f"{sparse_map({name: name for name in series_aggs})} AS series",
    )


def read_consensus_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from ``data_dir`` and apply :func:`build_consensus_months`."""
    return build_consensus_months(
        *read_tables(
            spark, data_dir, "consensus_forecasts", "macro_months", "side_series"
        )
    )


@job
def consensus_monthly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly rows per consensus series: gap and forecast vectors, flags, controls, staff forecasts, factors."""
    return read_consensus_months(spark, data_dir).drop("month_no")


@job
def consensus_month_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the consensus series into one record per month, matching the published snapshot schema."""
    return nest_month_records(read_consensus_months(spark, data_dir))


@job
def consensus_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export consensus rows with a growth nowcast as CSV, partitioned by series, and return the exported rows."""
    consensus = read_table(spark, data_dir, "consensus_forecasts")
    export_df = repartition_small_input(
        consensus.where(f"{is_in('series', CONSENSUS_SERIES)} AND {_HAS_NOWCAST}"),
        ["line_id"],
    )
    return (
        OutputFolder(spark, output_dir)
        .export(CONSENSUS_EXPORT, export_df)
        .select(*consensus.columns)
    )
