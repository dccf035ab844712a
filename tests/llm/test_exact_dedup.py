import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from macroloom.llm import golomb
from macroloom.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from macroloom.llm.queries import exact_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    ascii_lower,
    sort_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, cross_check, collect_tuples


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@given(
    st.lists(st.integers(0, 2**60), min_size=1)
    | st.lists(st.integers(0, 5), min_size=1)
)
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 1.7


def test_duplicate_groups_match_sql(spark, corpus_dir):
    assert_same_rows(
        exact_duplicate_groups(spark, corpus_dir),
        cross_check(corpus_dir, "exact_duplicate_groups"),
    )


@pytest.mark.parametrize(
    "false_alarm_bits", [10, -60], ids=["few false alarms", "all fingerprints collide"]
)
def test_edge_cases_match_brute_force(spark, false_alarm_bits):
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark)), false_alarm_bits
    )
    assert collect_tuples(result_df) == sort_rows(brute_force(EDGE_CASE_DOCUMENTS))


def test_skewed_corpus_matches_brute_force(spark):
    rows = [(n, "the same" if n % 3 == 0 else f"text {n % 1700}") for n in range(3000)]
    assert collect_tuples(
        find_exact_duplicates(documents(spark, rows, partitions=11))
    ) == sort_rows(brute_force(rows))


def test_flags_all_duplicates_with_few_false_positives(spark):
    hashed_df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "sha2(string(id % 19000), 256) AS text_sha256"
    )
    confusion_matrix = Counter(
        collect_tuples(
            flag_duplicate_candidates(hashed_df, 10), "id % 19000 < 1000", "shared"
        )
    )
    assert confusion_matrix[True, True] == 2000
    assert confusion_matrix[False, True] < 60


def test_deduplication_preserves_all_columns(spark):
    docs_df = with_clashing_columns(documents(spark))
    deduplicated_df = drop_exact_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, "place")
        for doc_id, _, _, is_canonical, _ in brute_force(EDGE_CASE_DOCUMENTS)
        if is_canonical
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "place") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
