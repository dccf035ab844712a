"""Tests for strict-mode loading and the date validation report, using synthetic invalid dates."""

import pytest

from macroloom.plans.intake.dates import DATE_QUARANTINE, strict_date_validation
from macroloom.plans.intake.economies import economy_folders_load
from macroloom.plans.shocks.announcements import raw_event_terms
from macroloom.sources.outputs import OutputFolder
from macroloom.sources.strictness import STRICT_SETTING
from macroloom.sources.tables import read_table
from tests.support import add_rows, final_plan, settings, collect_tuples, write_files

MISSING_VALUES = [None, "", " NA ", "NaN", "nan"]


@pytest.mark.parametrize(
    ("table", "column", "valid", "invalid"),
    [
        ("raw_events", "date_text", " 2020-01-02 14:00:00", "2/30/2011"),
        ("staff_forecasts", "gbdate", " 20200102 ", "2020-01-02"),
        ("panel_gaps", "ym", "2020-01", " 2020-01"),
    ],
)
def test_strict_load_rejects_invalid_dates_but_allows_missing_dates(
    spark, tmp_path, table, column, valid, invalid
):
    data_dir = add_rows(
        tmp_path, table, [{column: value} for value in (valid, *MISSING_VALUES)]
    )
    assert (
        final_plan(read_table(spark, data_dir, table, strict=True)).count("FileScan")
        == 1
    )
    add_rows(data_dir, table, [{"line_id": 77, "economy_id": 5, column: invalid}])
    assert read_table(spark, data_dir, table).count() == 7
    # Validation must still fail when the query filters out the invalid row and prunes the date column.
    with pytest.raises(
        Exception,
        match=rf"Table {table}, line 77 \(economy 5\) has the invalid date '{invalid}'",
    ):
        read_table(spark, data_dir, table, strict=True).where("economy_id = 1").count()


def test_strict_mode_fails_jobs_but_not_date_validation_report(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        "raw_events",
        [{"date_text": value} for value in ("NA", "1/2/2020", "TBD", "na")],
    )
    write_files(
        tmp_path, {"macro_months.csv": "daten,ebp\n2020-01-02,1\n,2\n2020-02-30,3"}
    )
    with settings(spark, {STRICT_SETTING: True}):
        with pytest.raises(Exception, match="raw_events, line 3 .* 'TBD'"):
            raw_event_terms(spark, data_dir).collect()
        with pytest.raises(Exception, match="macro_months, line 3 .* '2020-02-30'"):
            read_table(spark, data_dir, "macro_months").collect()
        strict_date_validation(spark, data_dir, str(tmp_path / "out"))
    assert collect_tuples(
        OutputFolder(spark, tmp_path / "out").read(DATE_QUARANTINE)
    ) == [
        ("macro_months", 2, 1, None, "missing", False),
        ("macro_months", 3, 1, "2020-02-30", "invalid", True),
        ("raw_events", 1, 1, "NA", "missing", False),
        ("raw_events", 3, 1, "TBD", "invalid", True),
        ("raw_events", 4, 1, "na", "invalid", False),
    ]


def test_strict_economy_folders_load_fails_on_malformed_record_without_writing_output(
    spark, tmp_path
):
    data_dir = write_files(
        tmp_path / "in", {"7/macro_months.csv": "daten,ebp\n2020-01-02,1,5"}
    )
    with settings(spark, {STRICT_SETTING: True}), pytest.raises(
        Exception, match="record 1 of .* extra_cells"
    ):
        economy_folders_load(spark, data_dir, str(tmp_path / "out"))
    assert OutputFolder(spark, tmp_path / "out").table_names() == []
