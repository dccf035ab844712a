import random
from itertools import combinations

import numpy as np
import pytest

from macroloom.llm import near_dedup
from macroloom.llm.frames import map_groups
from macroloom.llm.graph import components_by_core, connected_components
from macroloom.llm.near_dedup import drop_near_copies, find_near_duplicates
from macroloom.llm.queries import near_duplicate_groups
from macroloom.llm.setsketch import SetSketch
from macroloom.operators.partitioning import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    ascii_lower,
    sort_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, cross_check, make_df, collect_tuples

SKETCH = SetSketch()


def components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force(rows, shingle_size, percent):
    words = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        (
            {
                tuple(w[start : start + shingle_size])
                for start in range(max(1, len(w) - shingle_size + 1))
            }
            if w
            else set()
        )
        for w in words
    ]
    pairs = combinations(
        [(n, shingles) for n, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    ]
    for n, group in components(range(len(rows)), edges).items():
        representative = min(
            group,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        yield rows[n][0], len(shingle_sets[n]), rows[representative][
            0
        ], n == representative, len(group)


def random_hashes(start, stop):
    return np.random.default_rng(0).integers(0, 2**64, stop, np.uint64)[start:]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = SKETCH.registers(
        [
            random_hashes(0, 700),
            random_hashes(500, 2000),
            random_hashes(0, 2000),
            random_hashes(0, 0),
        ]
    )
    assert np.array_equal(SKETCH.merge(left, right), union)
    assert np.array_equal(SKETCH.merge(left, empty), left)


@pytest.mark.parametrize(
    "n_left, n_right, n_common",
    [(1000, 1000, 920), (10, 12, 9), (300, 3000, 150), (50, 50, 0)],
)
def test_joint_estimate_approximates_jaccard_similarity(n_left, n_right, n_common):
    n_union = n_left + n_right - n_common
    left, right = SKETCH.registers(
        [random_hashes(0, n_left), random_hashes(n_left - n_common, n_union)]
    )
    estimate = SKETCH.similarity(
        (left > right).sum(),
        (left < right).sum(),
        np.array(n_left / (n_left + n_right)),
    )
    assert estimate == pytest.approx(n_common / n_union, abs=0.06)


def test_corpus_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir),
        cross_check(corpus_dir, "near_duplicate_groups"),
    )


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    words = [f"w{n}" for n in range(104)]
    # Documents 101 and 102 share exactly 80 and 79 of the 100 shingles in document 100.
    boundary_rows = [
        (100, " ".join(words)),
        (101, " ".join(words[:84])),
        (102, " ".join(words[21:])),
    ]
    rows = EDGE_CASE_DOCUMENTS + boundary_rows
    result_df = find_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert collect_tuples(result_df) == sort_rows(brute_force(rows, 5, 80))
    assert collect_tuples(result_df.where("doc_id >= 100"), "component_id") == [
        (100,),
        (100,),
        (102,),
    ]


def test_large_buckets_split_into_small_tiles_match_brute_force(spark):
    original = generate_prose(1, 150)
    chain = [generate_prose(2, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, step))
    variants = [replace_random_words(original, 1 + n % 9, n) for n in range(200)]
    texts = (
        variants
        + [replace_random_words(text, 2, -n) for n, text in enumerate(variants[:90])]
        + chain
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_tuples(
        find_near_duplicates(documents(spark, rows), 3, 85, block_seats=8)
    ) == sort_rows(brute_force(rows, 3, 85))


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the node pairs verified on their full shingle sets, with one list per pass over the buckets."""
    pairs = []

    def spy_map_groups(df, key, func, schema):
        if "partners" in df.columns:
            pairs.append(
                [
                    frozenset(pair)
                    for pair in df.selectExpr("node", "explode(partners)").collect()
                ]
            )
        return map_groups(df, key, func, schema)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    return pairs


def make_templated_page(*passages):
    """Build a page from a shared 200-word template followed by passages given as (prefix, word count) pairs."""
    return " ".join(
        f"{prefix}.{n}"
        for prefix, length in [("menu", 200), *passages]
        for n in range(length)
    )


def test_templated_pages_need_linear_comparisons(spark, verified_pairs):
    n_pages, duplicated_ids = 4000, range(0, 4000, 40)
    pages = [(n, make_templated_page((n, 28))) for n in range(n_pages)]
    duplicates = [
        (n_pages + n, make_templated_page((n, 20), (-n - 1, 8))) for n in duplicated_ids
    ]
    result_df = find_near_duplicates(documents(spark, pages + duplicates), 3, 85)
    assert collect_tuples(result_df.where("NOT kept"), "doc_id", "component_id") == [
        (n_pages + n, n) for n in duplicated_ids
    ]
    leader_pairs, cross_component_pairs = verified_pairs
    assert len({*leader_pairs, *cross_component_pairs}) == len(leader_pairs) + len(
        cross_component_pairs
    )
    assert (
        len(leader_pairs)
        <= SetSketch.for_similarity(0.85, near_dedup.FALSE_NEGATIVE_RATE).bands
        * n_pages
    )
    assert len(cross_component_pairs) <= len(duplicates)


def test_templated_pages_with_variable_length_shared_passages_match_brute_force(
    spark, verified_pairs
):
    randrange = random.Random(0).randrange
    rows = [
        (
            n,
            make_templated_page(
                *((f"{kind}{randrange(25)}", randrange(8, 30)) for kind in "ab"),
                (n, randrange(16)),
            ),
        )
        for n in range(300)
    ]
    expected = sort_rows(brute_force(rows, 3, 85))
    assert 20 < sum(is_kept for *_, is_kept, _ in expected) < 280
    assert (
        collect_tuples(
            find_near_duplicates(documents(spark, rows), 3, 85, block_seats=16)
        )
        == expected
    )
    leader_pairs, cross_component_pairs = verified_pairs
    assert (
        len({*leader_pairs, *cross_component_pairs})
        == len(leader_pairs) + len(cross_component_pairs)
        > len(leader_pairs)
    )


def test_removes_near_duplicates_and_preserves_schema(spark):
    docs = with_clashing_columns(documents(spark))
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id") == sort_rows(
        row[:1] for row in brute_force(EDGE_CASE_DOCUMENTS, 5, 80) if row[3]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "all alone")]], ids=["no rows", "no candidates"]
)
def test_handles_input_without_duplicates(spark, rows):
    assert collect_tuples(find_near_duplicates(documents(spark, rows))) == list(
        brute_force(rows, 5, 80)
    )


@pytest.mark.parametrize("find", [connected_components, components_by_core])
def test_finds_connected_components_across_partitions(spark, find):
    nodes = random.Random(0).sample(range(1000), 160)
    path, star = nodes[:20], nodes[20:120]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(nodes[120:140], nodes[140:]),
    ]
    expected = [
        (node, min(group))
        for node, group in components(nodes, edges).items()
        if node != min(group)
    ]
    with scratch_tables(spark) as scratch:
        result_df = find(
            make_df(spark, "a bigint, b bigint", edges).repartition(6),
            scratch,
            links_per_task=30,
        )
        assert collect_tuples(result_df) == sorted(expected)
