"""Tests for revision statistics against hand-computed values, and for sketch error bounds."""

import numpy as np
import pytest

from macroloom.plans.revisions.responses import (
    SURVEY_CELLS,
    UNDATED_RESPONSES,
    survey_cells_load,
)
from macroloom.plans.revisions.sketches import (
    approx_distinct_forecasters,
    approx_revision_bands,
    estimate_distinct_forecasters,
)
from macroloom.plans.revisions.term_structure import (
    cpi_revision_term_structure,
    gdp_revision_term_structure,
)
from macroloom.sources.outputs import OutputFolder
from tests.brute_force.basics import group_rows
from tests.support import (
    add_rows,
    cross_check,
    final_plan,
    settings,
    table_rows,
    collect_tuples,
)

QUARTER = {"survey_year": 2020, "survey_quarter": 1}


@pytest.mark.parametrize(
    ("job", "revisers_only", "expected"),
    [
        (cpi_revision_term_structure, True, (6, 4, 67, -0.1625, 0.075, 0.27)),
        (gdp_revision_term_structure, True, (6, 3, 50, -0.17, 0.1, 0.28)),
        (cpi_revision_term_structure, False, (6, 4, 67, -0.15, 0.025, 0.25)),
    ],
)
def test_term_structure_matches_hand_computed_values(
    spark, tmp_path, job, revisers_only, expected
):
    cells = ["0", "0", "0.05", "-0.2", "0.1", "0.3", "", "NA"]
    data_dir = add_rows(
        tmp_path,
        "survey_responses",
        [{**QUARTER, "rcpi_1": cell, "rrgdp2": cell} for cell in cells],
    )
    stats_by_horizon = {
        row.horizon: row[4:]
        for row in job(spark, data_dir, revisers_only, include_error=True).collect()
    }
    assert len(stats_by_horizon) == 9
    assert stats_by_horizon["h0"] == pytest.approx(expected)
    assert stats_by_horizon["h-1"] == (0, 0, None, None, None, None)


def test_cpi_term_structure_prunes_columns_and_parses_once(
    spark, data_root, either_plan
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(
            cpi_revision_term_structure(spark, str(data_root / "sf0.001"))
        )
    assert "rrgdp" not in plan and "IsNotNull(survey_year)" in plan
    assert (
        plan.count("FileScan"),
        plan.count("Generate"),
        plan.count("collect_list"),
    ) == (1, 1, 0)
    assert "Broadcast" not in plan


def test_reloading_survey_cells_overwrites_table(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "survey_responses",
        [{**QUARTER, "rcpi_1": " NA", "rcpi_2": "inf"}, {"rcpi_1": "1"}],
    )
    for _ in range(2):
        survey_cells_load(spark, data_dir, str(tmp_path / "out"))
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_tuples(output.read(SURVEY_CELLS), "horizon", "cell_state") == [
        ("h0", "blank"),
        ("h1", "junk"),
    ]
    assert collect_tuples(output.read(UNDATED_RESPONSES), "response_id") == [(2,)]


@pytest.fixture(params=["made_up", "sf0.01"])
def tables(request, odd_tables, data_root):
    return odd_tables if request.param == "made_up" else str(data_root / request.param)


def test_approx_revision_bands_are_within_rank_error(spark, tables):
    revisions = [
        row
        for row in cross_check(tables, "revision_values")
        if row["revised"] and row["survey_year"]
    ]
    all_groups = group_rows(revisions, "survey_year", "variable", "horizon")
    groups = {key: rows for key, rows in all_groups.items() if len(rows) > 1}
    bands = collect_tuples(approx_revision_bands(spark, tables))
    assert [band[:3] for band in bands] == sorted(groups)
    for band in bands:
        values = np.array([row["revision"] for row in groups[band[:3]]])
        tolerance = 0.002 + 1 / len(values)
        assert band[3] == len(values)
        for quantile, estimate in zip((0.05, 0.5, 0.95), band[4:]):
            assert (values < estimate).mean() <= quantile + tolerance and (
                values <= estimate
            ).mean() >= quantile - tolerance


def test_approx_distinct_forecasters_is_within_tolerance(spark, tables):
    responses = table_rows(tables, "survey_responses")
    valid_responses = [
        row
        for row in responses
        if None not in (row["forecaster_id"], row["survey_year"])
    ]
    period_rows = [
        {**row, "period": period}
        for row in valid_responses
        for period in (str(row["survey_year"]), "all")
    ]
    groups = group_rows(period_rows, "economy_id", "period")
    estimates = collect_tuples(approx_distinct_forecasters(spark, tables))
    assert [row[:2] for row in estimates] == sorted(groups)
    for economy, period, responses, forecasters in estimates:
        assert responses == len(groups[economy, period])
        assert forecasters == pytest.approx(
            len(group_rows(groups[economy, period], "forecaster_id")), rel=0.05, abs=2
        )


def test_distinct_forecaster_estimates_are_accurate_at_high_cardinality(spark):
    columns = [
        "1 AS economy_id",
        "id div 450000 AS survey_year",
        "id % 300000 AS forecaster_id",
    ]
    estimates_df = estimate_distinct_forecasters(
        spark.range(900_000).selectExpr(*columns)
    )
    assert [row.forecasters for row in estimates_df.collect()] == pytest.approx(
        [300_000] * 3, rel=0.05
    )
