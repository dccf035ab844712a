"""Tests for precedence, skew handling, percentile and time-series operators."""

import datetime

import numpy as np
import pytest

from macroloom.operators.partitioning import (
    many_to_many_join,
    skew_join,
    salt_heavy_keys,
    split_by_range,
)
from macroloom.operators.percentiles import Measure, compute_percentile_bands
from macroloom.operators.precedence import (
    select_first_available_source,
    keep_first,
    keep_last,
)
from macroloom.operators.timeseries import (
    as_of_join,
    find_contiguous_blocks,
    fill_calendar,
    compute_vintage_revisions,
)
from macroloom.plans.estimation.event_studies import compute_window_responses
from macroloom.plans.shocks.announcements import join_external_shocks
from tests.support import final_plan, make_df, settings, collect_tuples


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_deduplication_preserves_nulls_in_selected_row(spark, value_type):
    df = make_df(
        spark,
        "key int, line int, a int, b int",
        [(1, 1, 1, None), (1, 3, None, 3), (1, 2, 2, 2)],
    )
    typed_df = df.selectExpr("key", "line", "a", f"cast(b AS {value_type}) AS b")
    assert collect_tuples(
        keep_last(typed_df, ["key"], "line"), "line", "a", "int(b)"
    ) == [(3, None, 3)]
    assert collect_tuples(
        keep_first(typed_df, ["key"], "line"), "line", "a", "int(b)"
    ) == [(1, 1, None)]


def test_source_is_selected_per_key_not_per_row(spark):
    df = make_df(
        spark,
        "key int, t int, main int, spare int",
        [(1, 1, 5, 8), (1, 2, None, 9), (2, 1, None, 7)],
    )
    selected_df = select_first_available_source(
        df, ["key"], {"rate": ["main", "spare"]}
    )
    expected = [(1, 1, 5, "main"), (1, 2, None, "main"), (2, 1, 7, "spare")]
    assert collect_tuples(selected_df, "key", "t", "rate", "rate_source") == expected


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 700, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join(spark, large_input_plans, skewed, how):
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS found")
    assert collect_tuples(skew_join(skewed, lookup_df, ["key"], how)) == collect_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_join_splits_heavy_key_with_upstream_and_downstream_aggregations(
    spark, large_input_plans, skewed
):
    size_options = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    aqe_conf = {
        f"spark.sql.adaptive.{name}": 1
        for name in (*size_options, "skewJoin.skewedPartitionFactor")
    }
    with settings(
        spark, {**aqe_conf, "spark.sql.adaptive.forceOptimizeSkewedJoin": False}
    ):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(joined_df.groupBy("key").sum("id", "count"))


def test_single_day_join_fanout_is_balanced_across_partitions(spark):
    id_exprs = ("id AS line_id", "1L AS economy_id")
    events_df = spark.range(200).selectExpr(*id_exprs, "DATE'2020-01-02' AS event_date")
    shocks_df = spark.range(400).selectExpr(
        *id_exprs, "DATE'2020-01-02' AS obs_date", "if(id < 200, 'brw', 'ns') AS series"
    )
    joined_df = join_external_shocks(
        events_df, shocks_df.selectExpr("*", "1D AS obs_value")
    )
    code_expr = "(line_id * 200 + brw_line_id) * 200 + ns_line_id - 200 AS code"
    stats_df = (
        joined_df.selectExpr("spark_partition_id() AS task", code_expr, "1 AS one")
        .groupBy("task")
        .sum("one", "code")
    )
    _, row_counts, checksums = zip(*stats_df.collect())
    assert (sum(row_counts), sum(checksums)) == (200**3, sum(range(200**3)))
    assert max(row_counts) < 3 * sum(row_counts) / spark.sparkContext.defaultParallelism


def test_many_to_many_join_handles_skew_on_both_sides(spark, large_input_plans, skewed):
    right_df = spark.range(0, 90, numPartitions=2).selectExpr(
        "if(id < 60, id % 2 * 5, id % 15) AS key", "id AS found"
    )
    assert collect_tuples(
        many_to_many_join(skewed, [right_df], ["key"])
    ) == collect_tuples(skewed.join(right_df, "key", "left"))


def test_only_heavy_keys_are_salted(large_input_plans, skewed):
    salted_df = salt_heavy_keys(skewed, ["key"], "id")
    assert (
        collect_tuples(salted_df.groupBy("key", "slice_no").count(), "max(count)")[0][0]
        < 30
    )
    assert collect_tuples(salted_df.where("key != 0"), "max(slice_no)") == [(0,)]


def test_split_by_range_covers_every_row_once(spark):
    splits = split_by_range(spark.range(-5, 6), "id", 3)
    assert [row for split_df in splits for row in collect_tuples(split_df)] == [
        (value,) for value in range(-5, 6)
    ]
    assert [
        split_df.count() for split_df in split_by_range(spark.range(0), "id", 2)
    ] == [0, 0]


def test_percentile_bands_are_exact_for_heavy_groups(spark, either_plan):
    value_expr = (
        "CASE key WHEN 1 THEN double(hash(id) % 3) ELSE hash(id) / 1e9 END AS v"
    )
    keyed_df = spark.range(0, 600_000, numPartitions=8).selectExpr(
        "id", "if(id < 9, 2, id % 2) AS key"
    )
    df = keyed_df.selectExpr("key", value_expr)
    measures = {"all": Measure("v"), "rare": Measure("v", "v > 2.146")}
    bands = compute_percentile_bands(df, ["key"], ["measure"], measures).collect()
    values_by_key = df.toArrow().to_pandas().groupby("key")["v"]
    assert len(bands) == 6
    for band in bands:
        group = values_by_key.get_group(band.key)
        filtered = group if band.measure == "all" else group[group > 2.146]
        expected = (
            np.percentile(filtered, [5, 50, 95]).tolist()
            if len(filtered) > 1
            else [None] * 3
        )
        assert (band.total, band.n) == (len(group), len(filtered))
        assert [band.p5, band.p50, band.p95] == pytest.approx(expected, abs=1e-12)


def test_fills_calendar_gaps_and_finds_contiguous_blocks(spark):
    monthly_df = make_df(
        spark, "key int, t int, v int", [(1, t, t) for t in (1, 2, 5, 7, 8)]
    )
    filled_df = fill_calendar(monthly_df.where("t < 7"), ["key"], "t")
    assert collect_tuples(filled_df, "t", "v") == [
        (1, 1),
        (2, 2),
        (3, None),
        (4, None),
        (5, 5),
    ]
    blocks = collect_tuples(
        find_contiguous_blocks(monthly_df, ["key"], "t"),
        "block_no",
        "periods",
        "gap_before",
        "is_longest",
    )
    assert blocks == [(1, 2, None, True), (2, 1, 2, False), (3, 2, 1, False)]


def test_as_of_join_skips_null_observations(spark):
    def make_date(day):
        return datetime.date(2020, 1, day)

    rates_df = make_df(
        spark,
        "key int, day date, rate double",
        [(1, make_date(2), 1.0), (1, make_date(4), None), (2, make_date(1), 9.0)],
    )
    left_df = make_df(
        spark,
        "key int, day date",
        [(1, make_date(1)), (1, make_date(2)), (1, make_date(5))],
    )
    actual = collect_tuples(
        as_of_join(left_df, rates_df, ["key"], "day", ["rate"]),
        "day",
        "rate",
        "rate_date",
    )
    assert actual == [
        (make_date(1), None, None),
        (make_date(2), 1.0, make_date(2)),
        (make_date(5), 1.0, make_date(2)),
    ]


@pytest.mark.parametrize(
    ("before", "after", "found"),
    [(7, 7, True), (8, 7, False), (7, 8, False), (1, 0, True)],
)
def test_window_endpoints_allow_seven_day_lookback(spark, before, after, found):
    event_date = datetime.date(2020, 1, 10)
    obs_dates = [
        event_date - datetime.timedelta(before),
        event_date + datetime.timedelta(30 - after),
    ]
    rate_schema = "rate_ffr double, rate_3m double, rate_1y double, rate_2y double"
    daily_df = make_df(
        spark,
        f"economy_id bigint, obs_date date, {rate_schema}",
        [(1, obs_dates[0], 1.0), (1, obs_dates[1], 1.5)],
    )
    responses_df = compute_window_responses(
        make_df(spark, "economy_id bigint, event_date date", [(1, event_date)]),
        daily_df,
    )
    assert (
        collect_tuples(
            responses_df, "offset_days", "before_date", "after_date", "rate_change"
        )
        == [(30, *obs_dates, 0.5)] * found
    )


@pytest.mark.parametrize(
    ("strict", "after_a_skipped_quarter"), [(False, (0.5, 0.0)), (True, (None, None))]
)
def test_vintage_revisions_align_on_target_quarter(
    spark, strict, after_a_skipped_quarter
):
    rows = [
        (1, 1, 1.0, 2.0, 3.0),
        (2, 1, 1.5, 2.5, 3.0),
        (3, 2, 3.0, 3.5, 4.0),
        (4, 4, 4.0, 4.0, 4.0),
        (5, 3, 1.0, 1.0, 1.0),
    ]
    vintages_df = make_df(
        spark, "no int, quarter int, b1 double, f0 double, f1 double", rows
    ).selectExpr("*", "1 AS key")
    revisions_df = compute_vintage_revisions(
        vintages_df, ["key"], "no", "quarter", ["b1", "f0", "f1"], strict
    )
    expected = [
        (None, None),
        (0.5, 0.5),
        (0.5, 0.5),
        after_a_skipped_quarter,
        (None, None),
    ]
    assert [
        row[1:] for row in collect_tuples(revisions_df, "no", "db1", "df0")
    ] == expected
