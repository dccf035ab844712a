"""Reading downloads and loose files. The file contents are made up, and many are damaged on purpose."""

import datetime
import os
from unittest.mock import patch

import pandas as pd
import pytest
from macroloom.plans.rates.ingest import QUARANTINE, landed_file_validation
from macroloom.sources import downloads as loose_downloads
from macroloom.sources.landed import (
    CURVE_FEEDS,
    FEED_LAYOUTS,
    dated_records,
    numbered_records,
    find_files_with_dated_records,
)
from macroloom.sources.outputs import OutputFolder
from macroloom.sources.tables import read_table
from tests.made_up import stata_days, make_stata_file
from tests.support import add_rows, settings, collect_tuples, write_files

DAY = datetime.date(2020, 1, 2)
STATA_BYTES = make_stata_file(fomc=[None, stata_days(DAY)], FFR=[1.0, None])
JSON_ELEMENT = '{"type": "EFFR", "effectiveDate": "2020-01-02", "percentRate": true}'

# Feed, content, and the expected status, records and dated records.
FILE_CASES = [
    (
        "ffr_csv",
        '\N{BOM}\r\n\r\nnote, DFF ,date\r\n"a,b",1.5,"2020-01-02"\r\n \r\nx,2\r\n',
        "ok",
        3,
        1,
    ),
    ("ffr_csv", "date,DFF\n", "no_rows", 0, 0),
    ("ffr_csv", "date,dff\n2020-01-02,1", "unreadable", 0, 0),
    ("ffr_csv", "\n", "unreadable", 0, 0),
    ("bill_csv", "", "empty", 0, 0),
    (
        "bill_mirror",
        "date,unit,close\n2020-01-02,pct,2.5\n2020-02-30,pct,1",
        "ok",
        2,
        1,
    ),
    (
        "curve_web",
        "2020-01-01,1,2\n Date,SVENY01,SVENY02\nDate,SVENY02,SVENY01\n2020-01-02,2",
        "ok",
        1,
        1,
    ),
    ("curve_web", "Date,X\nDate,SVENY01,SVENY02\n2020-01-02,1,2", "unreadable", 0, 0),
    (
        "ffr_json",
        f'{{"refRates": [7, null, {JSON_ELEMENT}, {{"type": "EFFR"}}]}}',
        "ok",
        2,
        1,
    ),
    ("ffr_json", f'{{"refRates": [{JSON_ELEMENT}, {{"ty', "unreadable", 0, 0),
    ("ffr_json", '{"refRates": "none"}', "no_rows", 0, 0),
    ("ffr_dta", STATA_BYTES, "ok", 2, 1),
    ("ffr_dta", STATA_BYTES[:-4], "unreadable", 0, 0),
    ("ffr_dta", make_stata_file(fomc=[1], rate=[1.0]), "unreadable", 0, 0),
    ("ffr_dta", make_stata_file(fomc=[1], FFR=["high"]), "unreadable", 0, 0),
    (
        "ffr_dta",
        make_stata_file(fomc=pd.Series(dtype=float), FFR=pd.Series(dtype=float)),
        "no_rows",
        0,
        0,
    ),
    ("ffr_dta", None, "empty", 0, 0),
    ("meeting_map", "GBdate,FOMCdate\nNA,20200101\n20191230,20200102", "ok", 2, 1),
    ("notice", None, "unknown_feed", 0, 0),
]


@pytest.fixture
def downloads(spark, tmp_path):
    rows = [
        {"feed": feed, "file_bytes" if feed == "ffr_dta" else "file_text": content}
        for feed, content, *_ in FILE_CASES
    ]
    return add_rows(tmp_path, "landed_files", rows)


def test_files_are_judged_and_quarantined_with_their_content(
    spark, downloads, tmp_path
):
    checks = landed_file_validation(spark, downloads, str(tmp_path / "out"))
    assert [
        row[1:]
        for row in collect_tuples(checks, "file_id", "status", "records", "dated")
    ] == [file[2:] for file in FILE_CASES]
    quarantine = OutputFolder(spark, tmp_path / "out").read(QUARANTINE)
    contents = collect_tuples(quarantine, "file_id", "file_text", "file_bytes")
    kept = [text if data is None else bytes(data) for _, text, data in contents]
    assert kept == [content for _, content, status, *_ in FILE_CASES if status != "ok"]


def test_records_keep_their_place_and_null_values(spark, downloads):
    records = dated_records(read_table(spark, downloads, "landed_files"), FEED_LAYOUTS)
    assert collect_tuples(
        records, "feed", "record_no", "obs_date", "coalesce(rate, rate_2y)", "rate_1y"
    ) == [
        ("bill_mirror", 1, DAY, 2.5, None),
        ("curve_web", 1, DAY, 2.0, None),
        ("ffr_csv", 1, DAY, 1.5, None),
        ("ffr_dta", 2, DAY, None, None),
        ("ffr_json", 1, DAY, None, None),
        ("meeting_map", 2, DAY, None, None),
    ]


def test_the_first_dated_record_tells_which_files_are_productive(spark, downloads):
    productive = find_files_with_dated_records(
        read_table(spark, downloads, "landed_files"), FEED_LAYOUTS
    )
    assert collect_tuples(productive, "file_id") == [
        (n,) for n, file in enumerate(FILE_CASES, start=1) if file[2] == "ok"
    ]


def test_csv_tables_are_typed_and_numbered_in_file_order(spark, tmp_path):
    folder = tmp_path / "macro_months.csv"
    folder.mkdir()
    header = "\N{BOM}Economy_ID, DATEN ,ZLB,UNRATE,extra\r\n"
    lines = "".join(f"1,1/2/2020,1.0,{n},x\r\n" for n in range(1, 2001))
    (folder / "a.csv").write_text(header + lines, "utf-8", newline="")
    (folder / "b.csv").write_text(
        header + "\r\n1,2020-01-02,.,NA\r\n", "utf-8", newline=""
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        rows = collect_tuples(
            read_table(spark, str(tmp_path), "macro_months"),
            "line_id",
            "daten",
            "zlb",
            "unrate",
            "ffr",
        )
    assert rows == [
        *((n, DAY, 1, n, None) for n in range(1, 2001)),
        (2001, DAY, None, None, None),
    ]


def test_stata_tables_are_loaded_across_files(spark, tmp_path):
    folder = tmp_path / "macro_months.dta"
    folder.mkdir()
    for name, rates in (("b.dta", [0.1 + 0.2]), ("a.dta", [5.5, None])):
        (folder / name).write_bytes(
            make_stata_file(economy_id=7, daten=pd.Timestamp(DAY), UNRATE=rates)
        )
    rows = collect_tuples(
        read_table(spark, str(tmp_path), "macro_months"),
        "line_id",
        "economy_id",
        "daten",
        "unrate",
    )
    assert rows == [(1, 7, DAY, 5.5), (2, 7, DAY, None), (3, 7, DAY, 0.1 + 0.2)]


def test_a_folder_of_downloads_serves_as_the_landed_files(spark, tmp_path):
    files = {
        "feed=ffr_dta/z.dta": STATA_BYTES,
        "feed=ffr_csv/a.csv": b"date,DFF\n2020-01-02,1\n\xff",
    }
    for second, (name, content) in enumerate(files.items(), start=1):
        path = tmp_path / "landed_files" / "economy_id=5" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (second, second))
    landed = read_table(spark, str(tmp_path), "landed_files")
    assert collect_tuples(landed, "file_id", "fetched_at")[0] == (
        1,
        datetime.datetime(1970, 1, 1, 0, 0, 1),
    )
    records = collect_tuples(
        dated_records(landed, FEED_LAYOUTS), "file_id", "economy_id", "feed", "rate"
    )
    assert records == [(1, 5, "ffr_dta", None), (2, 5, "ffr_csv", 1.0)]


def test_a_large_download_is_parsed_by_several_tasks_with_the_same_rows(
    spark, tmp_path
):
    days = (DAY + datetime.timedelta(n) if n % 9 else "n/a" for n in range(3000))
    lines = "".join(
        f"{day},{n},.\r\n" + "\r\n" * (n % 50 == 0) for n, day in enumerate(days)
    )
    preamble = "\N{BOM}" + "2020-01-01,looks,like data\n" * 700
    texts = [
        f"{preamble}Date,SVENY02,SVENY01\r\n{lines}Date,SVENY01,SVENY02\n{lines}",
        "no header\n" * 500,
        "Date,SVENY01,SVENY02\n2020-01-02,1,2",
    ]
    folder = "landed_files/economy_id=1/feed=curve_web"
    loose = write_files(
        tmp_path, {f"{folder}/{n}.csv": text for n, text in enumerate(texts)}
    )
    cells = add_rows(
        tmp_path / "cells",
        "landed_files",
        [{"feed": "curve_web", "file_text": text} for text in texts],
    )
    small_parts = patch.multiple(loose_downloads, WHOLE_FILE_BYTES=1000, PART_LINES=256)
    with small_parts, settings(spark, {"spark.sql.files.maxPartitionBytes": 16_000}):
        parts, whole = (
            read_table(spark, data_dir, "landed_files") for data_dir in (loose, cells)
        )
        sizes = collect_tuples(parts, "file_id", "length(file_text)")
    assert len(sizes) > 20 and max(size or 0 for _, size in sizes) < len(texts[0]) / 20
    found = collect_tuples(
        dated_records(parts, CURVE_FEEDS), "*", "spark_partition_id()"
    )
    assert [row[:-1] for row in found] == collect_tuples(
        dated_records(whole, CURVE_FEEDS)
    )
    assert len({row[-1] for row in found if row[0] == 1}) > 1
    numbered = [
        collect_tuples(numbered_records(files, CURVE_FEEDS, keep_barren_files=True))
        for files in (parts, whole)
    ]
    assert numbered[0] == numbered[1]


def test_large_downloads_are_validated_in_parts_as_if_they_were_whole(spark, tmp_path):
    dated = "".join(f"{DAY + datetime.timedelta(n)},1,2\n" for n in range(600))
    undated = "n/a,1,2\n" * 600
    preamble = "free text\n" * 255
    header = "Date,SVENY01,SVENY02\n"
    statuses = {
        preamble + header + undated + dated + undated: "ok",
        header + undated: "no_rows",
        preamble + header: "no_rows",
        preamble + dated: "unreadable",
        "Date,SVENY01\n" + dated: "unreadable",
        "\n" * 2000: "unreadable",
        "a small error page": "unreadable",
    }
    folder = "landed_files/economy_id=1/feed=curve_web"
    loose = write_files(
        tmp_path, {f"{folder}/{n}.csv": text for n, text in enumerate(statuses, 1)}
    )
    cells = add_rows(
        tmp_path / "cells",
        "landed_files",
        [{"feed": "curve_web", "file_text": t} for t in statuses],
    )
    with patch.multiple(loose_downloads, WHOLE_FILE_BYTES=1000, PART_LINES=256):
        in_parts = collect_tuples(
            landed_file_validation(spark, loose, str(tmp_path / "checks"))
        )
    assert in_parts == collect_tuples(landed_file_validation(spark, cells))
    assert [row[3] for row in in_parts] == list(statuses.values())
    assert in_parts[0][4:] == (1800, 600, DAY, DAY + datetime.timedelta(599))

    quarantine = OutputFolder(spark, tmp_path / "checks").read(QUARANTINE)
    set_aside = collect_tuples(
        quarantine, "regexp_extract(download_name, '([^/]+)@')", "file_text"
    )
    assert set_aside == [
        *((f"{n}.csv", None) for n in range(2, 7)),
        ("7.csv", "a small error page"),
    ]
