"""Tests for the broadcast, shuffle, matrix factorization and memory costs of resource-intensive jobs."""

import re
import uuid
from unittest.mock import patch

import numpy as np
import pytest

from macroloom.catalog import MARKET_CONTROLS
from macroloom.operators import percentiles
from macroloom.operators.least_squares import SharedControls
from macroloom.operators.partitioning import HEAVY_KEY_ROWS_CONF, get_target_parallelism
from macroloom.operators.regression import with_fitted_values
from macroloom.plans.estimation.projections import OUTCOME_COLUMNS
from macroloom.plans.revisions.term_structure import revision_bands_all_respondents
from macroloom.sources import stata
from macroloom.sources.landed import dated_records
from macroloom.sources.outputs import Table
from macroloom.sources.tables import read_table
from tests.brute_force.regressions import ols
from tests.made_up import make_stata_file
from tests.support import add_rows, final_plan, make_df, settings, collect_tuples


def steps(df, node_name):
    return [line for line in final_plan(df).splitlines() if node_name in line]


def count_shuffled_rows(df):
    """Collect the DataFrame and return the total shuffle records written across all stages."""
    sc = df.sparkSession.sparkContext
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        df.collect()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def make_noisy_study_tables(spark):
    """Build 100 synthetic months and events each for one economy and a null economy_id, with nulls in all measures."""

    def make_noise_exprs(table, columns):
        hash_exprs = {name: f"hash(id, '{table}', '{name}')" for name in columns}
        return [
            f"if({hash_expr} % 97 = 0, NULL, {hash_expr} / 4e9 + 1) AS {name}"
            for name, hash_expr in hash_exprs.items()
        ]

    base_df = spark.range(200)
    key_exprs = ["nullif(id % 2, 0) AS economy_id", "int(24000 + id DIV 2) AS month_no"]
    event_exprs = [
        "date_from_unix_date(int(id)) AS event_date",
        "1 AS main",
        "int(id % 7 = 0) AS unscheduled",
    ]
    measure_exprs = make_noise_exprs(
        "months", ["dtffr", *OUTCOME_COLUMNS, *MARKET_CONTROLS]
    )
    surprise_exprs = make_noise_exprs("events", ["mp1", "bs", *MARKET_CONTROLS])
    return base_df.selectExpr(
        *key_exprs, "int(NULL) AS zlb", *measure_exprs
    ), base_df.selectExpr(*key_exprs, *event_exprs, *surprise_exprs)


def test_response_vector_is_fitted_elementwise(spark):
    rows = [(0, [0.0, 1.0, None]), (1, [2.0, None, None]), (2, [1.0, 5.0, None])]
    fitted_df = with_fitted_values(
        make_df(spark, "t int, y array<double>", rows), [], "t", "y", "array(1D, t)"
    )
    assert collect_tuples(fitted_df, "n_fit", "k_fit") == [([3, 2, 0], [2, 2, 0])] * 3
    predicted = np.array(
        [values for _, values in collect_tuples(fitted_df, "t", "predicted")], float
    )
    expected = np.array([[0.5, 1, None], [1, None, None], [1.5, 5, None]], float)
    assert predicted == pytest.approx(expected, nan_ok=True)


def test_response_vector_supports_per_element_regressors(spark):
    rows = [(0, None, [0.0] * 3), (1, 1.0, [2.0] * 3), (2, 1.0, [1.0] * 3)]
    regressors = ["array(1D, t)", "array(1D)", "array(x)"]
    fitted_df = with_fitted_values(
        make_df(spark, "t int, x double, y array<double>", rows),
        [],
        "t",
        "y",
        regressors,
    )
    predicted = np.array(
        [values for _, values in collect_tuples(fitted_df, "t", "predicted")], float
    )
    assert predicted == pytest.approx(
        np.array([[0.5, 1, None], [1, 1, 1.5], [1.5, 1, 1.5]], float), nan_ok=True
    )


def test_shared_controls_are_factorized_once_and_missing_periods_invert_small_matrices():
    rng = np.random.default_rng(0)
    controls = np.column_stack([np.ones(120), rng.normal(size=(120, 40))])
    shock = rng.normal(size=(120, 1))
    shared_controls = SharedControls(controls)
    svd_widths = []
    inv_widths = []
    for _ in range(3):
        extra_controls = np.column_stack(
            [rng.normal(size=120), controls[:, 1] - controls[:, 2]]
        )
        responses = np.where(
            np.eye(120, 25, dtype=bool), np.nan, rng.normal(size=(120, 25))
        )
        with patch("numpy.linalg.svd", wraps=np.linalg.svd) as svd_spy:
            with patch("numpy.linalg.inv", wraps=np.linalg.inv) as inv_spy:
                [fits] = shared_controls.fit(
                    responses, shock, extra_controls, np.ones((120, 1), bool)
                )
        svd_widths += (call.args[0].shape[-1] for call in svd_spy.call_args_list)
        inv_widths += (call.args[0].shape[-1] for call in inv_spy.call_args_list)
        expected_fit = ols(
            np.column_stack([responses[:, 0], shock, controls[:, 1:], extra_controls])[
                1:
            ].tolist()
        )
        assert [fits[name][0] for name in ("k", "beta", "se")] == pytest.approx(
            [43, expected_fit.beta[1], expected_fit.se[1]]
        )
    assert (svd_widths, inv_widths) == ([41, 2, 2, 2], [1, 1, 1])


def test_stata_files_are_decoded_in_chunks_of_bounded_size():
    # Synthetic files; the last two are intentionally corrupt and missing, respectively.
    files = [make_stata_file(fomc=[1.0] * 5000, FFR=[None, 2.5] * 2500)] * 60 + [
        b"junk",
        None,
    ]
    chunks = list(stata.decode_stata_batches(files, ["fomc", "FFR"]))
    assert (
        max(chunk.nbytes for chunk in chunks)
        < 2 * stata.CHUNK_BYTES
        < sum(chunk.nbytes for chunk in chunks)
    )
    decoded = [file for chunk in chunks for file in chunk]
    assert [file.as_py() for file in decoded[59:]] == [
        [[1.0, None], [1.0, 2.5]] * 2500,
        None,
        None,
    ]


def test_only_heavy_groups_are_split_into_value_ranges(spark):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "least(id DIV 40, 2) AS key", "hash(id % 900) / 1e10 AS v"
    )
    with settings(spark, {HEAVY_KEY_ROWS_CONF: 100}):
        with patch.object(
            percentiles, "_brackets", wraps=percentiles._brackets
        ) as brackets_spy:
            bands_df = percentiles.compute_percentile_bands(
                df, ["key"], ["measure"], {"v": percentiles.Measure("v")}
            )
    range_counts = dict(brackets_spy.call_args.args[0].groupBy("key").count().collect())
    assert range_counts[0] == range_counts[1] == 1 and range_counts[2] > 100
    values_by_key = df.toArrow().to_pandas().groupby("key")["v"]
    expected = [
        (key, len(values), *np.percentile(values, [5, 50, 95]))
        for key, values in values_by_key
    ]
    assert collect_tuples(bands_df, "key", "n", "p5", "p50", "p95") == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


def test_responses_are_counted_without_shuffling_individual_cells(spark, tmp_path):
    rows = [
        {"survey_year": 2020, "survey_quarter": 1, "rcpi_1": value}
        for value in ("0", "0", "1", "2")
    ]
    bands_df = revision_bands_all_respondents(
        spark, add_rows(tmp_path, "survey_responses", rows)
    )
    exchanges = [
        node.partition("hashpartitioning")[2]
        for node in steps(bands_df, "Exchange hashpartitioning")
    ]
    assert exchanges and not [
        exchange for exchange in exchanges if "marked#" in exchange
    ]
    assert [row[5:] for row in bands_df.collect() if row.total] == [
        pytest.approx((4, 50, 0, 0.5, 1.85))
    ]


@pytest.mark.parametrize("heavy_rows", [0, 200])
def test_non_heavy_groups_shuffle_only_input_rows_and_final_bands(spark, heavy_rows):
    ids_df = spark.range(0, 2000 + heavy_rows, numPartitions=4)
    df = ids_df.selectExpr(
        "least(id DIV 20, 100) AS key", "if(id < 2000, hash(id) / 1e9, id % 2) AS v"
    )
    measures = {factor: percentiles.Measure(f"{factor} * v") for factor in (1, 2, 3)}
    with settings(spark, {HEAVY_KEY_ROWS_CONF: 100}):
        bands_df = percentiles.compute_percentile_bands(
            df, ["key"], ["factor"], measures
        )
    assert 2000 <= count_shuffled_rows(bands_df) <= 2000 + 100 * 3 + 1.25 * heavy_rows
    values_by_key = df.toArrow().to_pandas().groupby("key")["v"]
    expected = [
        (key, k, *np.percentile(k * values, [5, 50, 95]))
        for key, values in values_by_key
        for k in measures
    ]
    assert collect_tuples(bands_df, "key", "factor", "p5", "p50", "p95") == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]


@pytest.mark.parametrize("growth", [2, 6])
def test_ranking_parallelism_scales_with_cell_count(spark, growth):
    num_tasks = growth * get_target_parallelism(spark)
    df = spark.range(50 * num_tasks).selectExpr("id DIV 5 AS key", "double(id) AS v")
    measures = {"v": percentiles.Measure("v"), "negated": percentiles.Measure("-v")}
    with patch.object(percentiles, "TASK_CELLS", 100):
        bands_df = percentiles.compute_percentile_bands(
            df, ["key"], ["measure"], measures
        )
    assert re.findall(
        r"Exchange hashpartitioning.*slice_no#\d+, (\d+)", final_plan(bands_df)
    ) == [str(num_tasks)]


def test_stata_rates_stay_aligned_with_file_ids_across_chunks(spark):
    # Synthetic files; every third one is intentionally corrupt.
    rows = [
        (
            n,
            1,
            "ffr_dta",
            make_stata_file(fomc=[1.0], FFR=[float(n)]) if n % 3 else b"junk",
        )
        for n in range(10)
    ]
    files_df = make_df(
        spark, "file_id bigint, economy_id bigint, feed string, file_bytes binary", rows
    ).coalesce(1)
    with patch.object(stata, "CHUNK_BYTES", 3000):
        records_df = dated_records(files_df, ["ffr_dta"])
    assert collect_tuples(records_df, "file_id", "rate") == [
        (n, n) for n in range(10) if n % 3
    ]
