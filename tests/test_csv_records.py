"""Tests for the CSV record reader. The files are synthetic, and many are deliberately malformed."""

import csv
import io
import random
from unittest.mock import patch

from macroloom.plans.intake.records import MALFORMED_RECORDS, csv_records_load
from macroloom.sources import csv_records
from macroloom.sources.csv_records import read_csv_records
from macroloom.sources.outputs import OutputFolder
from macroloom.sources.tables import read_table
from tests.support import settings, collect_tuples, write_files

FRAGMENTS = [*'aé😀 \\\x00#,,"\n\n\r\N{LINE SEPARATOR}', '""', ',"', '",', "\r\n"]
SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 0,
}


def test_records_match_csv_module_across_block_boundaries(spark, tmp_path):
    rng = random.Random(0)
    headers = ["a,b,c\n", '\N{BOM}"C", a \r\n', '\n\n"x\ny",b\n']
    sizes = rng.choices([5, 50, 3000], k=15)
    files = {
        f"{n}.csv": headers[n % 3] + "".join(rng.choices(FRAGMENTS, k=size))
        for n, size in enumerate(sizes)
    }
    files["spanning.csv"] = 'a,b\n"' + "not, a record\n" * 300 + '",after\nlast'
    expected = []
    for name, text in sorted({**files, "empty.csv": "b"}.items()):
        # Trailing newlines at the end of a file are ignored, even inside an unclosed quote.
        content = text.removeprefix("\N{BOM}").rstrip("\r\n")
        header, *records = filter(None, csv.reader(io.StringIO(content, newline="")))
        for record_no, record in enumerate(records, start=1):
            fields = dict(zip((column.strip(" ").lower() for column in header), record))
            expected.append(
                (
                    len(expected) + 1,
                    name,
                    record_no,
                    *(fields.get(column, "") for column in "abc"),
                )
            )
    data_dir = write_files(tmp_path, {**files, "empty.csv": ""})
    with settings(spark, SMALL_BLOCK_SETTINGS):
        result = read_csv_records(spark, [data_dir], dict.fromkeys("abc", "NULL"))
    fields = (f"coalesce({column}, '')" for column in "abc")
    assert (
        collect_tuples(
            result.records,
            "line_no",
            "split_part(file_path, '/', -1)",
            "record_no",
            *fields,
        )
        == expected
    )


def test_quarantines_malformed_records_without_affecting_valid_ones(spark, tmp_path):
    long_field = "line\n" * 50
    records = [
        '" a\r\n""b"",\\",1,""',
        '"c\n",2,x,extra',
        ",3",
        f'"{long_field}",4',
        "d,5",
        '"open,6\ne,7',
    ]
    data_dir = write_files(
        tmp_path,
        {
            "review_actions.csv": "\n".join(
                ["run_id,action_id,replacement_text", *records]
            )
        },
    )
    with patch.object(csv_records, "MAX_RECORD_BYTES", 100):
        records = csv_records_load(spark, data_dir, str(tmp_path / "out"))
    assert collect_tuples(
        records, "record_no", "malformed", "action_id", "run_id", "replacement_text"
    ) == [
        (1, False, 1, ' a\r\n"b",\\', ""),
        (2, True, None, None, None),
        (3, False, 3, None, None),
        (4, True, None, None, None),
        (5, False, 5, "d", None),
        (6, True, None, None, None),
    ]
    assert collect_tuples(
        OutputFolder(spark, tmp_path / "out").read(MALFORMED_RECORDS).drop("file_path")
    ) == [
        (2, "extra_cells", '"c\n",2,x,extra'),
        (4, "too_long", '"line'),
        (6, "unclosed_quote", '"open,6\ne,7'),
    ]
    assert collect_tuples(
        read_table(spark, str(tmp_path / "out"), "review_actions"), "action_id"
    ) == [(1,), (3,), (5,)]


def test_quoted_newline_in_input_table_does_not_shift_values(spark, tmp_path):
    text = 'date_text,mp1,ff4\n1/2/2020,"n/a\nsee note",0.5\n1/3/2020,0.1,0.2,\n'
    events_df = read_table(
        spark, write_files(tmp_path, {"raw_events.csv": text}), "raw_events"
    )
    assert collect_tuples(events_df, "line_id", "mp1", "ff4") == [
        (1, "n/a\nsee note", "0.5"),
        (2, "0.1", "0.2"),
    ]
