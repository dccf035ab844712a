"""Parsers for downloaded files: CSV with varying headers, CSV with a free-text preamble, JSON and Stata.

Each file is one row of ``landed_files`` and is parsed into ``items`` (lines, elements or observations) within that row,
so parsing needs no shuffle, preserves record order and supports streaming. Malformed content never causes a failure.
If the table has a ``RECORDS_BEFORE`` column, a file may span multiple rows, each with the header and some of its lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from macroloom.functions.dates import compact_date, iso_date
from macroloom.functions.numbers import finite, parse_number
from macroloom.functions.sql import all_not_null, case_when, let, literal, is_in
from macroloom.functions.text import (
    split_csv_line,
    skip_to_line_with_prefix,
    parse_json_object,
    non_empty_lines,
    strip_bom,
)
from macroloom.operators.partitioning import (
    skew_join,
    repartition_small_input,
    with_exclusive_running_total,
)
from macroloom.operators.reshape import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    union_all,
)
from macroloom.sources.stata import stata_date, parse_stata_observations

# A record is "dated" if every date field in its layout is valid. All other fields are numeric.
DATE_FIELDS = ("obs_date", "edition_date")

# Sentinel that refers to the header's last column in a list of column names.
LAST_COLUMN = None

RECORDS_BEFORE = "records_before"
SOURCE_FILE_COLUMNS = ("file_id", "economy_id", "feed")
_FILE_TEXT_EXPR = strip_bom("file_text")
_PROBE_LINE_COUNT = 32


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a CSV file. ``fields`` maps each field to its candidate column names, in order of preference.

    The header is the first non-empty line, or the first line that starts with ``header_prefix``.
    """

    fields: Mapping[str, Sequence[str | None]]
    header_prefix: str | None = None
    parse_date: Callable[[str], str] = iso_date

    @property
    def lines(self) -> str:
        """SQL expression for the header and the non-empty lines after it."""
        return non_empty_lines(
            skip_to_line_with_prefix(_FILE_TEXT_EXPR, self.header_prefix)
            if self.header_prefix
            else _FILE_TEXT_EXPR
        )

    def position(self, field: str) -> str:
        """Return a SQL expression for the field's 0-based index in the ``header`` column, or null if it is absent."""
        position_exprs = (
            f"array_position(header, {literal(name)})" if name else "size(header)"
            for name in self.fields[field]
        )
        return case_when({f"{expr} > 0": f"int({expr}) - 1" for expr in position_exprs})

    @property
    def data_lines(self) -> str:
        """SQL expression for the lines after the header, or null if the header is missing any field."""
        return f"if({all_not_null(f'{field}_at' for field in self.fields)}, slice(lines, 2, size(lines)), NULL)"

    @property
    def items(self) -> str:
        """SQL expression that splits each data line into an array of values."""
        return f"transform({self.data_lines}, line -> {split_csv_line('line')})"

    def has_item(self, condition: str) -> str:
        """Return a SQL predicate for whether any ``item`` meets the condition. Parsing stops at the first match."""
        return f"exists({self.data_lines}, line -> {let('item', split_csv_line('line'), condition)})"


@dataclass(frozen=True)
class JsonLayout:
    """Layout of a JSON object whose ``array`` holds mixed element types, of which only ``element_type`` is read."""

    fields: Mapping[str, str]
    array: str
    element_type: str
    parse_date: Callable[[str], str] = iso_date

    def position(self, field: str) -> str:
        """Return the field's index within an item as a SQL literal."""
        return str(list(self.fields).index(field))

    @property
    def items(self) -> str:
        """SQL expression for each matching element's fields as strings, or null if the file is not a JSON object."""
        element_schema = literal(
            ", ".join(f"{key} string" for key in ("type", *self.fields.values()))
        )
        # Parse elements individually so that a malformed one does not affect the rest.
        elements_expr = f"transform(coalesce(body.{self.array}, array()), element -> from_json(element, {element_schema}))"
        filtered_expr = f"filter({elements_expr}, element -> element.type = {literal(self.element_type)})"
        values_expr = f"transform({filtered_expr}, element -> array({', '.join(f'element.{key}' for key in self.fields.values())}))"
        return let(
            "body",
            parse_json_object(_FILE_TEXT_EXPR, f"{self.array}: array<string>"),
            f"if(body IS NULL, NULL, {values_expr})",
        )


@dataclass(frozen=True)
class StataLayout:
    """Layout of a Stata dataset. ``fields`` maps each field to a numeric Stata variable."""

    fields: Mapping[str, str]


_YIELD_CURVE_LAYOUT = CsvLayout(
    {"obs_date": ["Date"], "rate_1y": ["SVENY01"], "rate_2y": ["SVENY02"]},
    header_prefix="Date,",
)

# File layout and source column names for each feed.
FEED_LAYOUTS = {
    "ffr_csv": CsvLayout({"obs_date": ["observation_date", "date"], "rate": ["DFF"]}),
    "bill_csv": CsvLayout(
        {"obs_date": ["observation_date", "date"], "rate": ["DGS3MO"]}
    ),
    "bill_mirror": CsvLayout({"obs_date": ["date"], "rate": ["yield_3m", LAST_COLUMN]}),
    "curve_web": _YIELD_CURVE_LAYOUT,
    "curve_local": _YIELD_CURVE_LAYOUT,
    "ffr_json": JsonLayout(
        {"obs_date": "effectiveDate", "rate": "percentRate"}, "refRates", "EFFR"
    ),
    "ffr_dta": StataLayout({"obs_date": "fomc", "rate": "FFR"}),
    "meeting_map": CsvLayout(
        {"obs_date": ["FOMCdate"], "edition_date": ["GBdate"]}, parse_date=compact_date
    ),
}
RATE_CSV_FEEDS = ("ffr_csv", "bill_csv", "bill_mirror")
CURVE_FEEDS = ("curve_web", "curve_local")


class _ParsedFiles(NamedTuple):
    """Files with ``content_size`` and ``items`` (null if unreadable), plus the field expressions for one ``item``."""

    files: DataFrame
    fields: Mapping[str, str]


def dated_records(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Return one row per dated record in the given feeds. ``record_no`` is its position among all its file's records."""
    record_dfs = (
        _explode_records(parsed, "posexplode(items)") for parsed in _open(files, feeds)
    )
    return union_all(*record_dfs).where("obs_date IS NOT NULL")


def numbered_records(
    files: DataFrame, feeds: Iterable[str], keep_barren_files: bool = False
) -> DataFrame:
    """Like :func:`dated_records`, but ``record_no`` counts only dated records, at the cost of parsing dates twice.

    If ``keep_barren_files`` is set, a file with no dated records yields one row with null record fields.
    """
    if RECORDS_BEFORE in files.columns:
        return _number_records_across_parts(files, feeds, keep_barren_files)
    generator = "posexplode_outer" if keep_barren_files else "posexplode"
    return union_all(
        *(
            _explode_records(
                parsed,
                f"{generator}(filter(items, item -> {parsed.fields['obs_date']} IS NOT NULL))",
            )
            for parsed in _open(files, feeds)
        )
    )


def extract_record_dates(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Return the given feeds' files with ``content_size`` and a ``dates`` array that has a null per undated record.

    The array itself is null if the file is unreadable or is missing a required column.
    """
    date_dfs = (
        with_columns_evaluated_once(
            parsed.files,
            {"dates": f"transform(items, item -> {parsed.fields['obs_date']})"},
        )
        for parsed in _open(files, feeds)
    )
    return union_all(
        *(df.select(*files.columns, "content_size", "dates") for df in date_dfs)
    )


def find_files_with_dated_records(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Return the ``SOURCE_FILE_COLUMNS`` of the given feeds' files that contain at least one dated record.

    A CSV file almost always has one in its first few lines, so it is scanned in full only if that probe finds none.
    """
    csv_layouts = {
        feed: FEED_LAYOUTS[feed]
        for feed in feeds
        if isinstance(FEED_LAYOUTS[feed], CsvLayout)
    }
    matched_dfs = [
        extract_record_dates(files, [feed]).where("array_max(dates) IS NOT NULL")
        for feed in feeds
        if feed not in csv_layouts
    ]
    if csv_layouts:
        probe_exprs = {
            "whole_text": "file_text",
            "file_text": rf"substring_index(file_text, '\n', {_PROBE_LINE_COUNT})",
        }
        probed_df = _with_has_record(
            with_columns(files.where(is_in("feed", csv_layouts)), probe_exprs),
            csv_layouts,
        )
        fallback_df = probed_df.selectExpr(
            *SOURCE_FILE_COLUMNS,
            "has_record AS shown",
            "if(has_record, NULL, whole_text) AS file_text",
        )
        matched_dfs.append(
            _with_has_record(fallback_df, csv_layouts).where("shown OR has_record")
        )
    return union_all(*(df.select(*SOURCE_FILE_COLUMNS) for df in matched_dfs))


def _with_has_record(files: DataFrame, layouts: Mapping[str, CsvLayout]) -> DataFrame:
    resolved_df, field_exprs = _resolve_field_positions(files, layouts)
    predicates = {
        feed: layout.has_item(f"{field_exprs['obs_date']} IS NOT NULL")
        for feed, layout in layouts.items()
    }
    return with_columns_evaluated_once(
        resolved_df, {"has_record": _build_feed_case_expr(predicates)}
    )


def _explode_records(parsed: _ParsedFiles, generator: str) -> DataFrame:
    exploded_df = parsed.files.selectExpr("*", f"{generator} AS (position, item)")
    record_no_expr = f"{RECORDS_BEFORE if RECORDS_BEFORE in exploded_df.columns else 0} + position + 1 AS record_no"
    return with_columns_evaluated_once(exploded_df, parsed.fields).selectExpr(
        *SOURCE_FILE_COLUMNS, record_no_expr, *parsed.fields
    )


def _number_records_across_parts(
    files: DataFrame, feeds: Iterable[str], keep_barren_files: bool
) -> DataFrame:
    """Implement :func:`numbered_records` for split files, where each part's dated-record offset is not yet known."""
    dated_df = dated_records(files, feeds)
    indexed_df = with_exclusive_running_total(dated_df, ["file_id", "record_no"], "1")
    joined_df = skew_join(
        indexed_df,
        aggregate(indexed_df, ["file_id"], {"file_start": "min(total_before)"}),
        ["file_id"],
    )
    records_df = with_columns(
        joined_df, {"record_no": "int(total_before - file_start + 1)"}
    ).select(*dated_df.columns)
    if not keep_barren_files:
        return records_df
    return skew_join(
        records_df,
        files.where(is_in("feed", feeds)).select(*SOURCE_FILE_COLUMNS).distinct(),
        SOURCE_FILE_COLUMNS,
        "right",
    )


def _filter_by_feeds(files: DataFrame, feeds: Iterable[str]) -> DataFrame:
    partition_keys = [
        key for key in ("file_id", RECORDS_BEFORE) if key in files.columns
    ]
    return repartition_small_input(files.where(is_in("feed", feeds)), partition_keys)


def _open(files: DataFrame, feeds: Iterable[str]) -> list[_ParsedFiles]:
    layouts = {feed: FEED_LAYOUTS[feed] for feed in feeds}
    text_layouts = {
        feed: layout
        for feed, layout in layouts.items()
        if not isinstance(layout, StataLayout)
    }
    parsed_stata = [
        _parse_stata_files(_filter_by_feeds(files, [feed]), layout)
        for feed, layout in layouts.items()
        if feed not in text_layouts
    ]
    return (
        [
            _parse_text_files(_filter_by_feeds(files, text_layouts), text_layouts),
            *parsed_stata,
        ]
        if text_layouts
        else parsed_stata
    )


def _parse_text_files(
    files: DataFrame, layouts: Mapping[str, CsvLayout | JsonLayout]
) -> _ParsedFiles:
    """Parse all text layouts in a single scan, representing each item as an array of strings."""
    resolved_df, field_exprs = _resolve_field_positions(files, layouts)
    items_expr = _build_feed_case_expr(
        {feed: layout.items for feed, layout in layouts.items()}
    )
    content_exprs = {
        "items": items_expr,
        "content_size": "coalesce(octet_length(file_text), 0)",
    }
    return _ParsedFiles(
        with_columns_evaluated_once(resolved_df, content_exprs), field_exprs
    )


def _resolve_field_positions(
    files: DataFrame, layouts: Mapping[str, CsvLayout | JsonLayout]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the files with a ``<field>_at`` index column per field, and the field expressions for one ``item``."""
    line_exprs = {
        feed: layout.lines
        for feed, layout in layouts.items()
        if isinstance(layout, CsvLayout)
    }
    if line_exprs:
        files = with_columns_evaluated_once(
            files, {"lines": _build_feed_case_expr(line_exprs)}
        )
        files = with_columns(
            files,
            {
                "header": f"transform({split_csv_line('get(lines, 0)')}, name -> trim(name))"
            },
        )
    position_exprs, field_exprs = {}, {}
    for field in dict.fromkeys(
        field for layout in layouts.values() for field in layout.fields
    ):
        layouts_with_field = {
            feed: layout for feed, layout in layouts.items() if field in layout.fields
        }
        position_exprs[f"{field}_at"] = _build_feed_case_expr(
            {
                feed: layout.position(field)
                for feed, layout in layouts_with_field.items()
            }
        )
        value_expr = f"get(item, {field}_at)"
        date_exprs = {
            feed: layout.parse_date(value_expr)
            for feed, layout in layouts_with_field.items()
        }
        field_exprs[field] = (
            _build_feed_case_expr(date_exprs)
            if field in DATE_FIELDS
            else parse_number(value_expr)
        )
    if "edition_date" in field_exprs:
        is_edition_date_missing = (
            f"edition_date_at IS NOT NULL AND {field_exprs['edition_date']} IS NULL"
        )
        field_exprs["obs_date"] = (
            f"if({is_edition_date_missing}, NULL, {field_exprs['obs_date']})"
        )
    return with_columns_evaluated_once(files, position_exprs), field_exprs


def _parse_stata_files(files: DataFrame, layout: StataLayout) -> _ParsedFiles:
    decoded_df = files.withColumn(
        "observations",
        parse_stata_observations("file_bytes", list(layout.fields.values())),
    )
    content_exprs = {
        "items": "observations",
        "content_size": "coalesce(octet_length(file_bytes), 0)",
    }
    field_exprs = {
        field: (stata_date if field in DATE_FIELDS else finite)(f"item[{index}]")
        for index, field in enumerate(layout.fields)
    }
    return _ParsedFiles(
        with_columns_evaluated_once(decoded_df, content_exprs), field_exprs
    )


def _build_feed_case_expr(exprs_by_feed: Mapping[str, str]) -> str:
    """Build a CASE expression on ``feed`` that is null for unlisted feeds. Identical expressions share a branch."""
    feeds_by_expr = {
        expr: [feed for feed in exprs_by_feed if exprs_by_feed[feed] == expr]
        for expr in exprs_by_feed.values()
    }
    return case_when(
        {is_in("feed", feeds): expr for expr, feeds in feeds_by_expr.items()}
    )
