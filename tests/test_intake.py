"""Tests for ingesting per-economy input, using synthetic files."""

import datetime

import pytest

from macroloom.plans.intake.economies import economy_folders_load
from macroloom.plans.monthly.macro import macro_outcomes_build
from macroloom.plans.shocks.policy_component import event_shocks_build
from macroloom.sources.tables import MissingInputError, read_table
from tests.expected import SOLVER_TOLERANCE, expected_rows
from tests.support import assert_same_rows, collect_tuples, write_files

DAY = datetime.date(2020, 1, 2)


def test_load_uses_per_file_headers_and_feeds_downstream_jobs(spark, tmp_path):
    files = {
        "7/macro_months.csv": "\N{BOM} daten ,ebp,zlb\r\n2020-01-02,1,1\r\n\r\n2020-01-02,2,NA\r\n,,\r\n",
        "economy_id=8/macro_months.csv": 'note,EBP,daten\n"a,\nb",3,1/2/2020',
        "economy_id=8/raw_events.csv": "mp1,date_text\n .5 ,2020-01-02 14:00:00\ninf",
    }
    data_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    expected = [
        (7, "macro_months", 1, DAY, {"ebp": 1, "zlb": 1}),
        (7, "macro_months", 2, DAY, {"ebp": 2}),
        (7, "macro_months", 3, None, {}),
        (8, "macro_months", 1, DAY, {"ebp": 3}),
        (8, "raw_events", 1, DAY, {"mp1": 0.5}),
        (8, "raw_events", 2, None, {}),
    ]
    assert collect_tuples(economy_folders_load(spark, data_dir, output_dir)) == expected
    assert collect_tuples(
        macro_outcomes_build(spark, output_dir), "economy_id", "var_ebp"
    ) == [(7, 2), (8, 3)]
    assert collect_tuples(economy_folders_load(spark, f"{data_dir}/7")) == expected[:3]


def test_standalone_folder_loads_as_single_economy(spark, tmp_path):
    data_dir = write_files(
        tmp_path / "some country", {"macro_months.csv": "daten,ebp\n2020-01-02,4"}
    )
    assert collect_tuples(economy_folders_load(spark, data_dir)) == [
        (1, "macro_months", 1, DAY, {"ebp": 4})
    ]
    assert collect_tuples(
        macro_outcomes_build(spark, data_dir), "economy_id", "var_ebp"
    ) == [(1, 4)]


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        (
            {"7/macro_months.csv": "date,ebp\n2020-01-02,1"},
            ValueError,
            "7/macro_months.csv lacks the column daten",
        ),
        (
            {"north/macro_months.csv": "daten\n2020-01-02"},
            ValueError,
            "not named by an economy",
        ),
        ({"7/other.csv": "daten"}, MissingInputError, "holds no CSV file"),
    ],
)
def test_invalid_folders_raise_descriptive_errors(
    spark, tmp_path, files, error, message
):
    with pytest.raises(error, match=message):
        economy_folders_load(spark, write_files(tmp_path, files))


def test_parquet_table_without_economy_id_loads_as_single_economy(
    spark, odd_tables, tmp_path
):
    events_df = (
        read_table(spark, odd_tables, "raw_events")
        .where("economy_id = 1")
        .drop("economy_id")
    )
    events_df.write.parquet(str(tmp_path / "raw_events.parquet"))
    expected = [
        row
        for row in expected_rows("event_shocks_build", odd_tables)
        if row["economy_id"] == 1
    ]
    assert_same_rows(
        event_shocks_build(spark, str(tmp_path)), expected, SOLVER_TOLERANCE
    )
