"""Read a directory of raw downloads, ``economy_id=<id>/feed=<feed>/<file>``, as the ``landed_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import case_when, literal, alias_expressions, is_in, over
from macroloom.operators.partitioning import (
    materialize,
    partition_for_compute,
    skew_join,
    with_exclusive_running_total,
)
from macroloom.operators.reshape import aggregate, with_columns, union_all
from macroloom.sources.landed import (
    CURVE_FEEDS,
    FEED_LAYOUTS,
    RATE_CSV_FEEDS,
    RECORDS_BEFORE,
)

# Column with a stable identifier for each download: its relative path plus its modification time.
DOWNLOAD_NAME = "download_name"

# CSV rate files above this size are split into parts of at most PART_LINES lines, flagged by the IS_PART column.
WHOLE_FILE_BYTES = 1 << 20
PART_LINES = 4096
IS_PART = "is_part"

_SPLITTABLE_FEEDS = (*RATE_CSV_FEEDS, *CURVE_FEEDS)
_PART_KEY = ("file_path", "block_start", "part_no")


def read_download_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read downloads as one row per file, splitting large CSV rate files into multiple rows.

    Each part is a self-contained CSV: the header plus a range of data lines starting at offset ``RECORDS_BEFORE``.
    No single task has to read or parse an entire large file. A large file with no header yields one row containing an
    empty line.

    File ids are assigned in order of modification time and shift when a file arrives with an older timestamp, so jobs
    that track files across runs use the ``DOWNLOAD_NAME`` column instead.
    """
    files = spark.read.format("binaryFile").load(path)
    listing_df = _build_file_listing(files)
    is_csv = is_in("string(feed)", _SPLITTABLE_FEEDS)
    is_large = f"length > {WHOLE_FILE_BYTES}"
    # Both filters are evaluated against the file listing, so large CSV files are not opened here.
    unsplit_df = _select_file_contents(files.where(f"NOT {is_csv}")).union(
        _select_file_contents(files.where(f"{is_csv} AND NOT {is_large}"))
    )
    text_df = spark.read.option("lineSep", "\n").text(path)
    lines = text_df.where(f"{is_csv} AND _metadata.file_size > {WHOLE_FILE_BYTES}")
    parts_df = skew_join(
        _parts(lines),
        listing_df.where(f"{is_csv} AND {is_large}"),
        ["file_path"],
        "right",
    )
    parts_df = with_columns(parts_df, {"file_text": r"coalesce(file_text, '\n')"})
    combined_df = union_all(
        listing_df.join(unsplit_df, "file_path"),
        partition_for_compute(parts_df, ["file_id", RECORDS_BEFORE]),
    )
    part_exprs = {
        RECORDS_BEFORE: f"coalesce({RECORDS_BEFORE}, 0)",
        IS_PART: f"({is_csv} AND {is_large}) IS TRUE",
    }
    return with_columns(combined_df, part_exprs).drop("file_path", "length")


def _build_file_listing(files: DataFrame) -> DataFrame:
    metadata_exprs = {
        "economy_id": "bigint(economy_id)",
        "feed": "string(feed)",
        "fetched_at": "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01')",
        DOWNLOAD_NAME: "concat(regexp_extract(path, '.*/(economy_id=.*)'), '@', unix_millis(modificationTime))",
    }
    listing_df = files.selectExpr(
        "_metadata.file_path", "path", "length", *alias_expressions(metadata_exprs)
    )
    numbered_df = with_exclusive_running_total(listing_df, ["fetched_at", "path"], "1")
    return materialize(
        numbered_df.selectExpr(
            "file_path", "length", "total_before + 1 AS file_id", *metadata_exprs
        )
    )


def _select_file_contents(files: DataFrame) -> DataFrame:
    is_stata = "endswith(lower(path), '.dta')"
    return files.selectExpr(
        "_metadata.file_path",
        f"if({is_stata}, NULL, make_valid_utf8(string(content))) AS file_text",
        f"if({is_stata}, content, NULL) AS file_bytes",
    )


def _parts(lines: DataFrame) -> DataFrame:
    """Split each file's non-empty lines into parts, dropping any preamble and starting every part with the header."""
    numbered_df = lines.where(r"value NOT IN ('', '\r')").selectExpr(
        *(
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
            "string(feed) AS feed",
        ),
        *("monotonically_increasing_id() AS row_no", "make_valid_utf8(value) AS line"),
    )
    sorted_lines_agg = {"lines": "sort_array(collect_list(struct(row_no, line))).line"}
    grouped_df = aggregate(
        with_columns(numbered_df, {"part_no": f"row_no DIV {PART_LINES}"}),
        [*_PART_KEY, "feed"],
        sorted_lines_agg,
    )
    prefix_expr = case_when(
        {
            f"feed = {literal(feed)}": literal(FEED_LAYOUTS[feed].header_prefix or "")
            for feed in _SPLITTABLE_FEEDS
        }
    )
    is_header = f"transform(lines, line -> startswith(line, {prefix_expr}))"
    header_position_df = with_columns(
        grouped_df, {"at": f"int(array_position({is_header}, true))"}
    )
    parts_df = materialize(
        with_columns(
            header_position_df,
            {"n_lines": "size(lines)", "header": "get(lines, at - 1)"},
        )
    )

    # These window functions process only one narrow row per part.
    running_window = over(
        ["file_path"], "block_start, part_no", "ROWS UNBOUNDED PRECEDING"
    )
    line_counts_df = with_columns(
        parts_df.drop("lines"),
        {"lines_before": f"sum(n_lines) {running_window} - n_lines"},
    )
    header_expr = f"first(if(at > 0, struct(lines_before + at AS line_no, header AS text), NULL), true) {running_window}"
    offsets_df = with_columns(line_counts_df, {"header": header_expr}).where(
        "lines_before + n_lines >= header.line_no"
    )
    data_lines_expr = (
        "slice(lines, int(greatest(header.line_no - lines_before, 0)) + 1, size(lines))"
    )
    return (
        parts_df.select(*_PART_KEY, "lines")
        .join(offsets_df, list(_PART_KEY))
        .selectExpr(
            "file_path",
            rf"concat_ws('\n', header.text, {data_lines_expr}) AS file_text",
            f"greatest(lines_before - header.line_no, 0) AS {RECORDS_BEFORE}",
        )
    )
