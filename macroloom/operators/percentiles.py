"""Exact percentile bands for groups of any size.

Values are scanned once. Rows are shuffled by group while still in wide format, with tasks sized by cell count (rows
times measures), and bands are computed within those tasks. Only the resulting bands are passed downstream.

Heavy groups are detected up front by counting rows per key, then salted and pre-aggregated to a count per value. These
counts are merged into a sketch with logarithmic buckets, similar to DDSketch (Masson et al. 2019), in which each bucket
also stores its minimum and maximum. Cumulative counts over the sketch locate the bucket containing each target rank. A
rank at either end of its bucket, or in a bucket of identical values, is resolved directly. Other ranks are looked up in
the value counts of their bucket alone, so no task processes all values of a heavy group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from macroloom.functions.sql import (
    all_not_null,
    constant_at,
    case_when,
    literal,
    alias_expressions,
    over,
)
from macroloom.operators.partitioning import (
    get_heavy_key_threshold,
    collect_key_stats,
    partition_for_compute,
)
from macroloom.operators.reshape import (
    Label,
    aggregate,
    with_columns,
    unpivot,
    union_all,
)

BAND_PERCENTILES = {"p5": 0.05, "p50": 0.5, "p95": 0.95}
MIN_BAND_VALUES = 2

# Target number of cells per task, small enough to sort in memory.
TASK_CELLS = 2_000_000

# Bucket width is 0.001 near zero and 0.1% of the value far from zero.
_VALUE_BUCKET_EXPR = "coalesce(floor(1000 * signum(value) * log1p(abs(value))), 0L)"
_PERCENTILE_POSITIONS = {
    name: f"({literal(quantile)} * (band_size - 1))"
    for name, quantile in BAND_PERCENTILES.items()
}
_PERCENTILE_RANKS = {
    f"{rounding}_{name}": f"{rounding}({position})"
    for name, position in _PERCENTILE_POSITIONS.items()
    for rounding in ("floor", "ceil")
}
_RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Measure:
    """SQL expressions for a ``value``, which must be finite or null, and the ``marked`` predicate that flags it."""

    value: str
    marked: str = "true"


def compute_percentile_bands(
    df: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    measures: Mapping[Label, Measure],
    marked_only: bool = True,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles, one row per group and measure. Keys must not be null.

    The keys of ``measures`` populate the ``labels`` columns. ``total`` counts a measure's non-null values and ``n`` the
    marked ones. The band covers the marked values, or all values if ``marked_only`` is false, and is null if there are
    fewer than two.
    """
    group = [*keys, "measure_no"]
    partials_df = _repartition_by_bucket(
        _compute_partial_aggregates(df, keys, list(measures.values()), marked_only),
        group,
    )
    regular_bands_df = with_columns(
        partials_df.where("NOT is_cut"),
        {name: f"numbers[{i}]" for i, name in enumerate(BAND_PERCENTILES)},
    )
    bands_df = union_all(
        *(
            part_df.select(*group, "total", "n", *BAND_PERCENTILES)
            for part_df in (
                regular_bands_df,
                _compute_heavy_group_bands(partials_df, group),
            )
        )
    )
    label_values = zip(
        *(label if isinstance(label, tuple) else (label,) for label in measures)
    )
    label_exprs = alias_expressions(
        {
            label: constant_at(values, "measure_no")
            for label, values in zip(labels, label_values)
        }
    )
    return bands_df.selectExpr(*keys, *label_exprs, "total", "n", *BAND_PERCENTILES)


def _compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], marked_only: bool
) -> DataFrame:
    """Aggregate regular groups to their final bands and heavy groups to value counts.

    A regular group has one row per measure, with a null ``value_range`` and its percentiles in ``numbers``. A heavy
    group has one row per measure, salt and value. That value is the only element of ``numbers``, and is null for cells
    that are missing or excluded from the band. ``weight`` counts the row's cells that are included in the band.
    """
    wide_df = _repartition_with_salt(df, keys, measures)
    salted_keys = [*keys, "slice_no"]
    long_df = _unpivot_measures(wide_df, salted_keys, measures, marked_only).where(
        all_not_null([*keys, "measure_no"])
    )

    # Spark sorts fastest when the leading column has few ties, whereas the first group key has many. This sort key also
    # keeps a group's measures adjacent, so their keys compress well in the next shuffle.
    window_keys = ["sort_key", *salted_keys, "measure_no"]
    keyed_df = with_columns(
        long_df, {"sort_key": f"xxhash64({', '.join(salted_keys)}) ^ measure_no"}
    )
    rank_exprs = {
        "place": f"row_number() {over(window_keys, 'value NULLS LAST')} - 1",
        "band_size": f"count(value) {over(window_keys, 'value NULLS LAST', _FULL_FRAME)}",
    }
    ranked_df = with_columns(
        keyed_df, {**rank_exprs, "heavy_value": "if(slice_no < 0, NULL, value)"}
    )
    counts = {
        "total": "count(marked)",
        "n": "count_if(marked)",
        "weight": "count(value)",
    }
    rank_values = {
        name: f"min(if(place = {rank}, value, NULL))"
        for name, rank in _PERCENTILE_RANKS.items()
    }
    aggregated_df = aggregate(
        ranked_df, [*window_keys, "band_size", "heavy_value"], counts | rank_values
    )
    output_exprs = {
        "value_range": f"if(slice_no < 0, NULL, {_VALUE_BUCKET_EXPR})",
        "numbers": f"if(slice_no < 0, array({', '.join(map(_interpolate_percentile, BAND_PERCENTILES))}), array(value))",
    }
    return with_columns(aggregated_df, {"value": "heavy_value"}).selectExpr(
        *keys, "measure_no", *counts, *alias_expressions(output_exprs)
    )


def _repartition_with_salt(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Repartition by key and the salt column ``slice_no``, which is -1 for regular groups."""
    key_stats = collect_key_stats(df, keys)
    rows_per_task = TASK_CELLS / len(measures)
    num_salts = (
        key_stats.largest
        // min(math.ceil(rows_per_task), get_heavy_key_threshold(df.sparkSession))
        + 1
    )
    # Include the input partition ID so that even identical rows are spread across salts.
    salt = f"xxhash64(spark_partition_id(), {', '.join(measure.value for measure in measures)})"
    salted_df = with_columns(
        df,
        {"slice_no": f"if({key_stats.is_heavy}, int(pmod({salt}, {num_salts})), -1)"},
    )
    return partition_for_compute(
        salted_df, [*keys, "slice_no"], math.ceil(key_stats.rows / rows_per_task)
    )


def _unpivot_measures(
    wide_df: DataFrame,
    piece: Sequence[str],
    measures: Sequence[Measure],
    marked_only: bool,
) -> DataFrame:
    """Unpivot to one row per non-null cell.

    The first row of each salted key (the ``piece`` columns) also keeps its null cells, with ``marked`` set to null.
    """
    measure_exprs = {
        measure_no: {
            "value": (
                f"if({measure.marked}, {measure.value}, NULL)"
                if marked_only
                else measure.value
            ),
            "marked": f"if({measure.value} IS NULL, NULL, ({measure.marked}) <=> true)",
        }
        for measure_no, measure in enumerate(measures)
    }
    flagged_df = with_columns(
        wide_df, {"opens_piece": f"row_number() {over(piece, 'slice_no')} = 1"}
    )
    return unpivot(
        flagged_df, [*piece, "opens_piece"], ["measure_no"], measure_exprs
    ).where("opens_piece OR marked IS NOT NULL")


def _repartition_by_bucket(partials_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Repartition the partial aggregates by value bucket in one reusable shuffle. ``is_cut`` flags heavy groups.

    Column pruning or predicate pushdown below the shuffle would prevent exchange reuse and make a consumer recompute
    the aggregates. The counts are therefore packed into one column, and ``is_cut`` references the nondeterministic
    ``spark_partition_id()`` so that the optimizer can't push down filters on it.
    """
    count_cols = ("total", "n", "weight")
    packed_df = partials_df.selectExpr(
        *group, "value_range", f"array({', '.join(count_cols)}) AS counts", "numbers"
    )
    unpack_exprs = {name: f"counts[{i}]" for i, name in enumerate(count_cols)}
    is_heavy = "value_range IS NOT NULL AND spark_partition_id() >= 0"
    return with_columns(
        packed_df.repartition(*group, "value_range"),
        {**unpack_exprs, "value": "numbers[0]", "is_cut": is_heavy},
    )


def _compute_heavy_group_bands(
    partials_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute the counts and percentile bands of the heavy groups."""
    value_counts_df = partials_df.where("is_cut").select(
        *group, "value_range", "value", "weight"
    )
    # Spark's size estimate ignores the row growth from unpivoting, so without the hint it would broadcast the counts.
    brackets_df = _brackets(_summarize_buckets(partials_df, group), group)
    candidates_df = brackets_df.hint("shuffle_hash").join(
        value_counts_df, [*group, "value_range"], "left"
    )
    running_window = over([*group, "value_range"], "value", _RUNNING_FRAME)
    ranked_df = with_columns(
        candidates_df, {"next_rank": f"first_rank + sum(weight) {running_window}"}
    )
    rank_values = {
        name: f"coalesce(min({name}), min(if(next_rank > {rank}, value, NULL)))"
        for name, rank in _PERCENTILE_RANKS.items()
    }
    rank_values_df = aggregate(
        ranked_df, [*group, "total", "n", "band_size"], rank_values
    )
    return with_columns(
        rank_values_df,
        {name: _interpolate_percentile(name) for name in BAND_PERCENTILES},
    )


def _summarize_buckets(partials_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute each bucket's counts, minimum (``least``) and maximum (``greatest``)."""
    sums = {name: f"sum({name})" for name in ("total", "n", "weight")}
    bounds = {"least": "min(value)", "greatest": "max(value)"}
    return aggregate(partials_df, [*group, "value_range", "is_cut"], sums | bounds)


def _brackets(sketch: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return one row per bucket that must be searched, plus one row per heavy group for all remaining buckets.

    Each row includes the values of the target ranks that can be resolved from bucket bounds alone.
    """
    running_window = over(group, "value_range", _RUNNING_FRAME)
    full_window = over(group, "value_range", _FULL_FRAME)
    totals = {
        "total": f"sum(total) {full_window}",
        "n": f"sum(n) {full_window}",
        "band_size": f"sum(weight) {full_window}",
    }
    buckets_df = with_columns(
        sketch.where("is_cut"),
        {"first_rank": f"sum(weight) {running_window} - weight", **totals},
    )
    offsets = {
        name: f"({rank} - first_rank)" for name, rank in _PERCENTILE_RANKS.items()
    }
    has_interior_rank = " OR ".join(
        f"{offset} > 0 AND {offset} < weight - 1" for offset in offsets.values()
    )
    resolved_values = {
        name: _value_from_bucket_bounds(offset) for name, offset in offsets.items()
    }
    flagged_df = with_columns(
        buckets_df,
        {"is_open": f"least < greatest AND ({has_interior_rank})", **resolved_values},
    )
    search_keys = {
        name: f"if(is_open, {name}, NULL)" for name in ("value_range", "first_rank")
    }
    resolved_aggs = {name: f"min({name})" for name in _PERCENTILE_RANKS}
    return aggregate(
        with_columns(flagged_df, search_keys),
        [*group, "total", "n", "band_size", *search_keys],
        resolved_aggs,
    )


def _value_from_bucket_bounds(place: str) -> str:
    """Return SQL for the value at zero-based offset ``place`` in a bucket, or null if its bounds don't determine it."""
    is_max = f"{place} = weight - 1 OR least = greatest"
    return case_when(
        {
            f"{place} < 0 OR {place} >= weight": "NULL",
            f"{place} = 0": "least",
            is_max: "greatest",
        }
    )


def _interpolate_percentile(name: str) -> str:
    """Return SQL that linearly interpolates a percentile between the values at its floor and ceiling ranks."""
    position = _PERCENTILE_POSITIONS[name]
    interpolated = f"floor_{name} + (ceil_{name} - floor_{name}) * ({position} - floor({position}))"
    return f"if(band_size >= {MIN_BAND_VALUES}, {interpolated}, NULL)"
