"""License notices in this module are intentionally misspelled to test fuzzy matching."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    NoticeMatcher,
    scan_licenses,
)
from macroloom.llm.queries import license_report
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    edit_distance,
    ascii_lower,
    sort_rows,
    with_clashing_columns,
)
from tests.support import table_rows, collect_tuples

BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FINDER = NoticeMatcher(LICENSE_NOTICES)


def brute_force(doc_id, text, *_):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(phrase.split(), label) for phrase, label in BASE_NOTICES.items()]
    matches = [
        (start, label)
        for start in range(len(words))
        for p, label in phrases
        if words[start : start + len(p)] == p
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def select_base_columns(report_df):
    return collect_tuples(
        report_df,
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
    )


def test_corpus_report_matches_brute_force(spark, labelled_dir):
    report_df = license_report(spark, labelled_dir)
    assert select_base_columns(report_df) == [
        brute_force(*row.values()) for row in table_rows(labelled_dir, "documents")
    ]
    assert {"gpl", "all-rights-reserved"} < {
        labels for (labels,) in collect_tuples(report_df, "labels")
    }


def test_edge_cases_match_brute_force(spark, tmp_path):
    texts = [
        "CC-BY-NC cc_by_nc\ncc by nc",
        "é 😀 UNDER\tthe (MIT) license; Apache License, Version 2.0",
        "thunder the mit licensed acc by nc cc by ncé",
        f"{LONG_TEXT} under the MIT license",
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, start=100))
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert select_base_columns(license_report(spark, str(tmp_path))) == sort_rows(
        brute_force(*row) for row in rows
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é 😀 Released UNDER the MIT licence.", [("mit", 1, "UNDER the MIT licence")]),
        (
            "see the GNU Generai Pub1ic  License",
            [("gpl", 2, "GNU Generai Pub1ic  License")],
        ),
        ("see the GNU Generai Pub1ic  Lisense", []),
        (
            "Allrights reserved. CC0 1.0",
            [("all-rights-reserved", 1, "Allrights reserved"), ("cc0", 0, "CC0 1.0")],
        ),
        ("under the MPL license", [("mpl", 0, "under the MPL license")]),
        ("Apache License, Version 1.1", []),
        ("operates under the city license, not under the site license", []),
        ("under the AGPL license", [("agpl", 0, "under the AGPL license")]),
        ("under tbe EPL license", [("epl", 1, "under tbe EPL license")]),
        (
            "// SPDX-License-Identifier: MIT",
            [("mit", 0, "SPDX-License-Identifier: MIT")],
        ),
        ("under the old license, cc by me", []),
    ],
)
def test_reports_match_spans_and_edit_distances(text, expected):
    _, spans = FINDER.find(text)
    assert [
        (label, edits, matched_text) for label, _, edits, *_, matched_text in spans
    ] == expected
    assert all(
        text[start:stop] == matched_text for *_, start, stop, matched_text in spans
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 40), st.integers(0, 1), st.sampled_from(["", "x", "e", " "])
        ),
        max_size=4,
    )
)
def test_seed_filter_keeps_all_matches_within_max_edits(edits):
    notice = LicenseNotice("gpl", "gnu general public license")
    text = f"see the {notice.phrase} at home"
    for position, n_removed, inserted in edits:
        text = text[:position] + inserted + text[position + n_removed :]
    words = text.split()
    ngrams = (
        " ".join(words[start:stop])
        for stop in range(len(words) + 1)
        for start in range(stop)
    )
    min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
    distances = [span[2] for span in NoticeMatcher([notice]).find(text)[1]]
    assert distances == ([min_distance] if min_distance <= notice.max_edits else [])


def test_handles_column_name_collisions_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, [(1, "cc by nc")]))
    assert collect_tuples(
        scan_licenses(docs), "n_words", "notices[0].label", "label"
    ) == [(3, "cc-by-nc", "label")]
    assert scan_licenses(documents(spark, [])).collect() == []
