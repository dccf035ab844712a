"""Streaming jobs that maintain forecast revision metrics from survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroloom.catalog import ECONOMY_KEY
from macroloom.functions.nested import record
from macroloom.functions.numbers import exceeds_tolerance, rounded_percent
from macroloom.functions.sql import alias_expressions
from macroloom.operators.precedence import keep_last
from macroloom.operators.reshape import aggregate, aggregate_and_unpivot, with_columns
from macroloom.plans.revisions.levels import (
    FORECASTER_KEYS,
    LEVEL_VARIABLES,
    NEXT_QUARTER_LEVELS,
    NOWCAST_COLUMNS,
    get_latest_answers,
)
from macroloom.plans.revisions.responses import (
    CELL_FIELDS,
    QUARTER_KEYS,
    filter_dated_responses,
    get_revision_cells,
    cast_responses,
)
from macroloom.registry import job
from macroloom.sources.outputs import OutputFolder, Table
from macroloom.sources.tables import stream_table
from macroloom.streaming.runner import run_stream, upsert_stream

_LEVEL_COLUMNS = (*NOWCAST_COLUMNS, *NEXT_QUARTER_LEVELS)


def revision_shares(responses: DataFrame) -> DataFrame:
    """Count distinct and revised responses per economy, quarter, variable and horizon, omitting all-null groups."""
    count_exprs = {
        cell: {
            "total": f"count({column})",
            "revised": f"count_if({exceeds_tolerance(column, tolerance)})",
        }
        for cell, (column, tolerance) in get_revision_cells().items()
    }
    typed_responses = cast_responses(
        filter_dated_responses(responses).dropDuplicates(["response_id"])
    )
    counts = aggregate_and_unpivot(
        typed_responses, QUARTER_KEYS, CELL_FIELDS, count_exprs
    ).where("total > 0")
    return with_columns(counts, {"pct_revised": rounded_percent("revised", "total")})


def compute_latest_revisions(answers: DataFrame) -> DataFrame:
    """Return the nowcasts and their revisions from each forecaster's latest answer.

    The two latest answers are kept in the ``answers`` array. New data can never make an older answer relevant again,
    so an incremental update needs no other history.
    """
    answer_struct = record(
        ["quarter_no", "survey_year", "survey_quarter", "response_id", *_LEVEL_COLUMNS]
    )
    latest_answers = aggregate(
        answers,
        FORECASTER_KEYS,
        {"answers": f"slice(sort_array(collect_list({answer_struct}), false), 1, 2)"},
    )
    previous_answer = "if(get(answers, 1).quarter_no = answers[0].quarter_no - 1, get(answers, 1), NULL)"
    columns = {
        name: f"answers[0].{name}"
        for name in ("survey_year", "survey_quarter", "response_id")
    }
    for variable in LEVEL_VARIABLES:
        columns[f"{variable}_nowcast"] = f"answers[0].{variable}_0"
        columns[f"{variable}_revision"] = (
            f"answers[0].{variable}_0 - {previous_answer}.{variable}_1"
        )
    return latest_answers.selectExpr(
        *FORECASTER_KEYS, *alias_expressions(columns), "answers"
    )


def _merge_forecaster_revisions(rows: DataFrame) -> DataFrame:
    answers = rows.selectExpr(*FORECASTER_KEYS, "inline(answers)")
    return compute_latest_revisions(
        keep_last(answers, [*FORECASTER_KEYS, "quarter_no"], "response_id")
    )


REVISION_SHARES = Table(
    "revision_shares",
    keys=("survey_year", "survey_quarter", *ECONOMY_KEY, *CELL_FIELDS),
)
NOWCAST_REVISIONS = Table(
    "nowcast_revisions", keys=FORECASTER_KEYS, merge=_merge_forecaster_revisions
)


@job
def stream_revision_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the share of forecasters who revised. Late responses count toward their survey quarter."""
    responses = stream_table(spark, data_dir, "survey_responses", files_per_batch)
    return upsert_stream(
        revision_shares(responses), OutputFolder(spark, output_dir), REVISION_SHARES
    )


@job
def stream_nowcast_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each forecaster's latest nowcast revision, handling corrections and late answers."""
    output = OutputFolder(spark, output_dir)
    run_stream(
        stream_table(spark, data_dir, "survey_responses", files_per_batch),
        output,
        lambda version, batch_df: version.upsert(
            NOWCAST_REVISIONS,
            compute_latest_revisions(get_latest_answers(batch_df, _LEVEL_COLUMNS)),
        ),
    )
    return output.read(NOWCAST_REVISIONS).drop("answers")
