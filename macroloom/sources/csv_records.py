"""A splittable CSV reader that supports multiline records and per-file headers.

A quoted field may contain line breaks, so whether a line starts a record depends on all preceding text. Spark's
``multiLine`` reader therefore reads each file in a single task. This reader splits files into blocks like plain text
and evaluates every line for both initial quote states: outside quotes and inside quotes. One window propagates both
states through each block, and a second window, over one row per block, resolves each block's actual initial state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from macroloom.functions.sql import case_when, literal, alias_expressions, over
from macroloom.functions.text import parse_csv_record, has_unclosed_quote
from macroloom.operators.partitioning import (
    Materialize,
    materialize,
    skew_join,
    with_exclusive_running_total,
)
from macroloom.operators.reshape import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    union_all,
)

# An unmatched quote can extend a record to the end of the file, so lines are only collected for records up to this size.
MAX_RECORD_BYTES = 64 << 20

# Columns that locate a record and, if it is malformed, describe the error.
RECORD_METADATA_COLUMNS = ("file_path", "record_no", "record_problem", "record_text")
RECORD_METADATA_SCHEMA = (
    "file_path string, record_no bigint, record_problem string, record_text string"
)

_BLOCK_KEY = ("file_path", "block_start")
_RECORD_KEY = ("file_path", "record_no")
# Indexes into the per-state arrays: 0 if the text starts outside quotes, 1 if it starts inside.
_QUOTE_STATES = (0, 1)
_IS_BLANK = r"line IN ('\n', '\r\n', '\r')"


class CsvFiles(NamedTuple):
    """Parsed CSV files. ``headers`` holds each ``file_path`` and its column ``names``; ``records`` holds the data rows."""

    headers: DataFrame
    records: DataFrame


def read_csv_records(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, str],
    store: Materialize = materialize,
) -> CsvFiles:
    """Read the given ``columns`` as strings from all files at or under ``paths``.

    Header matching ignores case and surrounding spaces. ``columns`` maps each name to a default expression, used when a
    file lacks that column. The expression may reference ``line_no``, which numbers records across all files in path order.

    A record ends at LF, CRLF or CR outside quotes, and empty lines are skipped. Fields are unquoted but otherwise
    returned verbatim. Unquoted empty fields are null, as are fields missing from a short record.
    ``record_no`` numbers each file's records from 1, excluding the header. A malformed record has its ``record_text``
    and one of these ``record_problem`` values: 'extra_cells'; 'unclosed_quote', where the record extends to the end of
    the file, excluding trailing line endings; or 'too_long', where only the first line is read.
    """
    lines = store(_read_lines_with_quote_state(spark, paths))
    blocks = store(_summarize_blocks(lines))
    raw_records = _assemble_records(lines, blocks)

    names_expr = f"transform({parse_csv_record('text')}, name -> lower(trim(coalesce(name, '')))) AS names"
    record_counts = aggregate(
        blocks, ["file_path"], {"n_records": "sum(n_records) - 1"}
    )
    headers = store(
        raw_records.where("record_no = 0")
        .selectExpr("file_path", names_expr)
        .join(record_counts, "file_path")
    )
    column_indexes = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in columns
    )
    file_layouts = with_exclusive_running_total(
        headers, ["file_path"], "n_records", store
    ).selectExpr(
        "file_path",
        "total_before",
        "size(names) AS n_names",
        f"array({column_indexes}) AS places",
    )

    data_records = skew_join(
        raw_records.where("record_no > 0"), file_layouts, ["file_path"], "inner"
    )
    parsed = with_columns_evaluated_once(
        data_records,
        {"cells": parse_csv_record("text"), "line_no": "total_before + record_no"},
    )
    validated = with_columns(
        parsed,
        {
            "record_problem": "coalesce(problem, if(size(cells) > n_names, 'extra_cells', NULL))"
        },
    )
    field_exprs = {
        name: f"if(places[{n}] < 0, {columns[name]}, get(cells, places[{n}]))"
        for n, name in enumerate(columns)
    }
    records = with_columns(
        validated, {"record_text": "if(record_problem IS NULL, NULL, text)"}
    )
    return CsvFiles(
        headers.select("file_path", "names"),
        records.selectExpr(
            *RECORD_METADATA_COLUMNS, "line_no", *alias_expressions(field_exprs)
        ),
    )


def _read_lines_with_quote_state(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read each ``line`` with its terminator, adding ``starts_quoted`` and a running record count, ``n_started``.

    Both are arrays indexed by the initial quote state of the line's block.
    """
    terminated_expr = r"concat(make_valid_utf8(value), '\n')"
    split_lines_expr = rf"if(contains(value, '\r'), split({terminated_expr}, '(?<=\r)(?!\n)'), array({terminated_expr}))"
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        list(paths)
    )
    block_columns = ("_metadata.file_path", "_metadata.file_block_start AS block_start")
    lines = text_df.selectExpr(*block_columns, f"explode({split_lines_expr}) AS line")
    end_state_exprs = (
        f"int({has_unclosed_quote(line)})" for line in ("line", """concat('"', line)""")
    )
    with_end_states = with_columns(
        lines,
        {
            "row_no": "monotonically_increasing_id()",
            "ends_quoted": f"array({', '.join(end_state_exprs)})",
        },
    )
    running_window = over(_BLOCK_KEY, "row_no", "ROWS UNBOUNDED PRECEDING")
    count_exprs = (
        f"count_if(starts_quoted[{state}] = 0 AND NOT {_IS_BLANK}) {running_window}"
        for state in _QUOTE_STATES
    )
    return with_columns(
        _propagate_quote_state(with_end_states, _BLOCK_KEY, "row_no"),
        {"n_started": f"array({', '.join(count_exprs)})"},
    )


def _propagate_quote_state(
    texts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Add ``starts_quoted``, indexed by the group's initial state, from ``ends_quoted``, indexed by each row's start state.

    Each row either resets the quote state to a fixed value, preserves it or flips it, so only the flips since the last
    reset matter.
    """
    preceding_window = over(
        by, order, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_flips = with_columns(
        texts,
        {"flips": f"count_if(ends_quoted[0] > ends_quoted[1]) {preceding_window}"},
    )
    base_expr = "if(ends_quoted[0] = ends_quoted[1], ends_quoted[0] - flips, NULL)"
    with_base = with_columns(
        with_flips, {"base": f"last({base_expr}, true) {preceding_window}"}
    )
    start_state_exprs = (
        f"int(pmod(coalesce(base, {state}) + flips, 2))" for state in _QUOTE_STATES
    )
    return with_columns(
        with_base, {"starts_quoted": f"array({', '.join(start_state_exprs)})"}
    ).drop("flips", "base")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``true_case``) and count the records starting in it and earlier in its file."""
    end_state_exprs = ", ".join(
        f"max_by(ends_quoted[starts_quoted[{state}]], row_no)"
        for state in _QUOTE_STATES
    )
    count_exprs = ", ".join(f"max(n_started[{state}])" for state in _QUOTE_STATES)
    blocks = aggregate(
        lines,
        _BLOCK_KEY,
        {
            "ends_quoted": f"array({end_state_exprs})",
            "n_started": f"array({count_exprs})",
        },
    )
    resolved_blocks = _propagate_quote_state(
        blocks, ["file_path"], "block_start"
    ).selectExpr(
        *_BLOCK_KEY,
        "starts_quoted[0] AS true_case",
        "n_started[starts_quoted[0]] AS n_records",
    )
    return with_columns(
        resolved_blocks,
        {
            "n_earlier": f"sum(n_records) {over(['file_path'], 'block_start')} - n_records"
        },
    )


def _assemble_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build each record's ``text`` without its line ending. The header is record 0. Only multiline records are shuffled."""
    position_exprs = {
        "record_no": "n_earlier + n_started[true_case] - 1",
        "is_first": "starts_quoted[true_case] = 0",
        "is_last": "ends_quoted[starts_quoted[true_case]] = 0",
    }
    lines = skew_join(lines, blocks, _BLOCK_KEY, "inner").selectExpr(
        *_BLOCK_KEY, "row_no", "line", *alias_expressions(position_exprs)
    )
    single_line_records = lines.where(
        f"is_first AND is_last AND NOT {_IS_BLANK}"
    ).selectExpr(*_RECORD_KEY, "line AS text")

    fragments = lines.where("NOT (is_first AND is_last)")
    size_expr = "sum(octet_length(line))"
    error_conditions = {
        "NOT bool_or(is_last)": "'unclosed_quote'",
        f"{size_expr} > {MAX_RECORD_BYTES}": "'too_long'",
    }
    record_sizes = aggregate(
        fragments,
        _RECORD_KEY,
        {"n_bytes": size_expr, "problem": case_when(error_conditions)},
    )
    retained_fragments = skew_join(fragments, record_sizes, _RECORD_KEY, "inner").where(
        f"is_first OR n_bytes <= {MAX_RECORD_BYTES}"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(block_start, row_no, line))).line, '')"
    multiline_records = aggregate(
        retained_fragments, [*_RECORD_KEY, "problem"], {"text": concat_expr}
    )
    return with_columns(
        union_all(single_line_records, multiline_records),
        {"text": r"trim(TRAILING '\r\n' FROM text)"},
    )
