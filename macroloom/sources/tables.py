"""Input table schemas, and batch and streaming readers for the input directory."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macroloom import catalog
from macroloom.functions.sql import alias_expressions
from macroloom.sources.downloads import read_download_parts
from macroloom.sources.files import read_csv_table, read_stata_table, cast_date_columns
from macroloom.sources.filesystem import Location
from macroloom.sources.strictness import checked_strictly, is_strict


class MissingInputError(FileNotFoundError):
    """Raised when a required input directory or table is missing."""


def _build_column_ddl(sql_type: str, *column_groups: Iterable[str]) -> str:
    return ", ".join(f"{name} {sql_type}" for group in column_groups for name in group)


def _expand_horizon_columns(*prefixes: str) -> list[str]:
    return [f"{prefix}{h}" for prefix in prefixes for h in catalog.FORECAST_HORIZONS]


_LINE_KEY_DDL = "line_id bigint, economy_id bigint"

_COLUMN_DDL = {
    "survey_responses": (
        "response_id bigint, economy_id bigint, forecaster_id bigint, survey_year int, survey_quarter int",
        "received_at timestamp_ntz",
        _build_column_ddl(
            "string",
            *(variable.cells.values() for variable in catalog.REVISION_VARIABLES),
        ),
        _build_column_ddl(
            "double",
            _expand_horizon_columns("pgdp_"),
            ["pgdp_10y"],
            _expand_horizon_columns("unemp_"),
        ),
    ),
    "consensus_forecasts": (
        _LINE_KEY_DDL,
        "series string, ym string, possible int, nzlb int",
        _build_column_ddl(
            "double",
            _expand_horizon_columns(
                "dp_", "dg_", "df_", "du_", "cpi_", "rgdp_", "ff_", "un_"
            ),
        ),
        _build_column_ddl("double", catalog.CONSENSUS_SHOCKS, catalog.MARKET_CONTROLS),
        _build_column_ddl(
            "double", _expand_horizon_columns("gpcpif", "grgdpf", "ffr", "unempf")
        ),
    ),
    "panel_gaps": (
        _LINE_KEY_DDL,
        "idn bigint, ym string, bcff_time int",
        _build_column_ddl("double", _expand_horizon_columns("dp_", "dg_", "df_")),
    ),
    "staff_forecasts": (
        _LINE_KEY_DDL,
        "sheet string, gbdate string",
        _build_column_ddl("double", ["b1"], _expand_horizon_columns("f")),
    ),
    "prepared_events": (
        _LINE_KEY_DDL,
        "event_date date, main int, unscheduled int, nzlb int, possible int, scheduled int",
        _build_column_ddl(
            "double",
            catalog.FUTURES_SURPRISES,
            catalog.NOMINAL_YIELDS,
            catalog.REAL_YIELDS,
            catalog.RETURNS,
        ),
        _build_column_ddl(
            "double",
            ["ff4_mr", "mps", "bs"],
            catalog.MARKET_CONTROLS,
            catalog.STAFF_CONTROLS,
        ),
    ),
    "raw_events": (
        _LINE_KEY_DDL,
        _build_column_ddl(
            "string", ["date_text", "unscheduled", "main", "mp1", "ff2", "ff3", "ff4"]
        ),
        _build_column_ddl(
            "string", [f"ed{n}" for n in range(1, 9)], catalog.MARKET_CONTROLS
        ),
    ),
    "futures_curve": (
        _LINE_KEY_DDL,
        "curve_date date, horizon string, modified double, source_ed2 double",
    ),
    "macro_months": (
        _LINE_KEY_DDL,
        "daten date, zlb int",
        _build_column_ddl(
            "double",
            catalog.MACRO_LEVELS,
            catalog.MACRO_CONTROLS,
            catalog.MARKET_CONTROLS,
            ["ust2y", "sp500"],
        ),
    ),
    "side_series": (
        _LINE_KEY_DDL,
        "series string, obs_date date, released_on date, obs_value double",
    ),
    "landed_files": (
        "file_id bigint, economy_id bigint, feed string, fetched_at timestamp_ntz, file_text string, file_bytes binary",
    ),
    "review_inbox": ("push_id bigint, pushed_at timestamp_ntz, payload string",),
    "review_actions": (
        "action_id bigint, run_id string, suggestion_id string, action_kind string, replacement_text string",
        "acted_at timestamp_ntz",
    ),
    "documents": ("doc_id bigint, text string",),
}
SCHEMAS = {table: ", ".join(parts) for table, parts in _COLUMN_DDL.items()}

# Readers by file or directory extension. A directory with no extension contains raw downloaded files.
_READERS = {
    ".parquet": lambda spark, path, schema: spark.read.schema(
        _parquet_schema(schema)
    ).parquet(path),
    ".csv": read_csv_table,
    ".dta": read_stata_table,
}
_LANDED_READERS = {
    **_READERS,
    "": lambda spark, path, _: read_download_parts(spark, path),
}
_TEXT_DATE_EXTENSIONS = (".csv", ".dta")


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    optional: bool = False,
    strict: bool | None = None,
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table>.parquet``, falling back to ``.csv`` and then ``.dta``.

    Files without ``economy_id`` are treated as a single economy; other missing columns are null. A missing table
    raises an error, or returns an empty DataFrame if ``optional``. A large raw download may span several rows.

    By default, invalid dates become null and extra CSV fields are ignored. With ``strict``, either one fails the job
    during its normal scan, without an extra pass. If ``strict`` is None, the session config is used.
    """
    extension = _find_extension(spark, data_dir, table)
    if extension is None and optional:
        return empty_table(spark, SCHEMAS[table])
    df = _read_by_extension(spark, data_dir, table, extension)
    if is_strict(spark, strict):
        df = checked_strictly(df, table)
    return (
        cast_date_columns(df, SCHEMAS[table])
        if extension in _TEXT_DATE_EXTENSIONS
        else df
    )


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for validation jobs, skipping strict checks and leaving string dates unparsed."""
    return _read_by_extension(
        spark, data_dir, table, _find_extension(spark, data_dir, table)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str, optional: bool = False
) -> list[DataFrame]:
    """Read several tables with :func:`read_table`, in the order given."""
    return [read_table(spark, data_dir, table, optional) for table in tables]


def has_tables(spark: SparkSession, data_dir: str, *tables: str) -> bool:
    """Return whether all the given tables exist in the input directory."""
    return all(_find_extension(spark, data_dir, table) is not None for table in tables)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files that arrive in its directory."""
    location = Location(spark, f"{data_dir}/{table}.parquet")
    if not location.exists():
        raise MissingInputError(f"There is nothing to stream at {location.path}.")
    # The file source requires a directory or a glob, so wrap a single file in a glob that matches only that file.
    path = location.path if location.is_folder() else f"{data_dir}/{{{table}.parquet}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    df = (
        spark.readStream.schema(_parquet_schema(SCHEMAS[table]))
        .options(**options)
        .parquet(path)
    )
    return checked_strictly(df, table) if is_strict(spark) else df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    null_columns = {
        field.name: f"cast(NULL AS {field.dataType.simpleString()})"
        for field in StructType.fromDDL(schema)
    }
    return spark.range(0).selectExpr(*alias_expressions(null_columns)).where("false")


@cache
def _parquet_schema(schema: str) -> StructType:
    """Parse the DDL schema and add a default ``economy_id``, which Spark uses for files that lack the column."""
    struct_type = StructType.fromDDL(schema)
    if "economy_id" in struct_type.names:
        struct_type["economy_id"].metadata = {
            "EXISTS_DEFAULT": f"{catalog.DEFAULT_ECONOMY_ID}L"
        }
    return struct_type


def _find_extension(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the table's file extension, or None if the table is not in the input directory."""
    for extension in _LANDED_READERS if table == "landed_files" else _READERS:
        if Location(spark, f"{data_dir}/{table}{extension}").exists():
            return extension
    if not Location(spark, str(data_dir)).exists():
        raise MissingInputError(f"The input folder {data_dir} does not exist.")
    return None


def _read_by_extension(
    spark: SparkSession, data_dir: str, table: str, extension: str | None
) -> DataFrame:
    if extension is None:
        raise MissingInputError(f"The input table {table} is absent from {data_dir}.")
    return _LANDED_READERS[extension](
        spark, f"{data_dir}/{table}{extension}", SCHEMAS[table]
    )
