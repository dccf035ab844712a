"""Boundary tests for statistics with a minimum sample size, at the minimum and one observation below it."""

import datetime

import pytest

from macroloom.plans.revisions.term_structure import (
    cpi_revision_term_structure,
    gdp_revision_term_structure,
)
from macroloom.plans.shocks.policy_component import (
    out_of_sample_shock_scores,
    policy_shock_component,
)
from tests.support import add_rows, collect_tuples

QUARTER = {"survey_year": 2020, "survey_quarter": 1}


def make_futures(day):
    return {f"ed{contract}": float(day**contract) for contract in range(1, 5)}


def events(*sample_sizes):
    """Return (economy_id, day) pairs: one economy per sample size, with that many announcements."""
    return [(size, day) for size in sample_sizes for day in range(1, size + 1)]


def make_prepared_event(economy_id, day, **values):
    return {
        "economy_id": economy_id,
        "event_date": datetime.date(2020, 1, day),
        **values,
    }


def test_percentile_band_requires_two_revisions(spark, tmp_path):
    rows = [
        {**QUARTER, "economy_id": economy_id, "rcpi_1": str(value)}
        for economy_id, value in events(1, 2)
    ]
    bands_df = cpi_revision_term_structure(
        spark, add_rows(tmp_path, "survey_responses", rows)
    )
    assert collect_tuples(bands_df.where("horizon = 'h0'"), "n", "p50") == [
        (1, None),
        (2, 1.5),
    ]


def test_absolute_gdp_revision_must_exceed_tolerance(spark, tmp_path):
    rows = [
        {**QUARTER, "rrgdp2": value}
        for value in ("0.05", "-0.05", "0.0500001", "-0.0500001")
    ]
    bands_df = gdp_revision_term_structure(
        spark, add_rows(tmp_path, "survey_responses", rows)
    )
    assert collect_tuples(bands_df.where("horizon = 'h0'"), "total", "n") == [(4, 2)]


def test_policy_shock_requires_four_observations(spark, tmp_path):
    add_rows(
        tmp_path,
        "prepared_events",
        [
            make_prepared_event(economy_id, day, **make_futures(day))
            for economy_id, day in events(3, 4)
        ],
    )
    scores_df = policy_shock_component(spark, add_rows(tmp_path, "side_series", []))
    assert set(collect_tuples(scores_df, "n_fit", "score IS NOT NULL")) == {
        (3, False),
        (4, True),
    }


def test_out_of_sample_score_requires_four_observations_from_prior_years(
    spark, tmp_path
):
    training_events = [
        (economy_id, day, f"12/{32 - day}/2019") for economy_id, day in events(3, 4)
    ]
    rows = [
        {
            "economy_id": economy_id,
            "date_text": date_text,
            "main": "1",
            **{name: str(x) for name, x in make_futures(day).items()},
        }
        for economy_id, day, date_text in [
            *training_events,
            (3, 5, "1/1/2020"),
            (4, 5, "1/1/2020"),
        ]
    ]
    scores_df = out_of_sample_shock_scores(
        spark, add_rows(tmp_path, "raw_events", rows)
    )
    assert set(collect_tuples(scores_df, "n_fit", "score IS NOT NULL")) == {
        (0, False),
        (3, False),
        (4, True),
    }
