import math
import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import jaccard_join
from macroloom.llm.jaccard_join import (
    JaccardJoinConfig,
    find_jaccard_components,
    build_similarity_graph,
    count_neighbors,
)
from macroloom.llm.pigeonhole import compute_partition_digests
from macroloom.llm.queries import similarity_components
from macroloom.llm.signature_tree import Tile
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
from tests.llm.test_near_dedup import brute_force
from tests.support import collect_tuples


def brute_force_groups(rows, config):
    return sort_rows(
        (*row[:3], row[4])
        for row in brute_force(rows, config.shingle_words, config.percent)
    )


def similar_pairs(sets, percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (m, n, len(a & b))
        for (m, a), (n, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    }


def tile(sets, percent, blocks=None):
    indices = list(range(len(sets)))
    zeros = [0] * len(sets)
    metadata = {
        "position": indices,
        "label": indices,
        "neighbourhood": zeros,
        "block": blocks or zeros,
    }
    return Tile(
        pa.table(
            {
                **metadata,
                "n_shingles": list(map(len, sets)),
                "tokens": list(map(list, sets)),
            }
        ),
        percent,
    )


def generate_set_families(seed):
    """Generate sets of widely varying sizes, each with variants spanning a range of similarity thresholds."""
    rng, sets = random.Random(seed), []
    for size in rng.choices([1, 3, 10, 40, 400], k=6):
        original = rng.sample(range(3000), size)
        for _ in range(rng.randrange(1, 12)):
            n_removed, n_added = (rng.randrange(1 + size // 5) for _ in range(2))
            sets.append(
                {
                    *rng.sample(original, size - n_removed),
                    *rng.sample(range(3000), n_added),
                }
            )
    return rng.sample(sets, len(sets))


def generate_variants_and_chain():
    original = generate_prose(1, 150)
    chain = [generate_prose(2, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [replace_random_words(original, 1 + n % 5, n) for n in range(120)]
    texts = (
        variants
        + [replace_random_words(text, 1, -n) for n, text in enumerate(variants[:60])]
        + chain
        + variants[:5]
    )
    return list(enumerate(random.Random(0).sample(texts, len(texts))))


@given(st.integers(), st.sampled_from([5, 30, 60, 80, 90, 100]))
@settings(deadline=None)
def test_similar_sets_always_share_a_digest(seed, percent):
    sets = [*generate_set_families(seed), set()]
    digests = list(
        map(
            set,
            compute_partition_digests(
                [np.array(sorted(tokens), np.uint64) for tokens in sets], percent
            ).to_pylist(),
        )
    )
    assert all(digests[m] & digests[n] for m, n, _ in similar_pairs(sets, percent))
    assert not digests[-1]


def test_unrelated_sets_share_no_digest():
    sets = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    digests = compute_partition_digests(list(sets), 90).flatten()
    assert len(digests.unique()) == len(digests) < 0.25 * sets.size


@given(st.integers(), st.sampled_from([30, 80, 90, 100]), st.floats(0, 1))
@settings(deadline=None)
def test_traversal_never_prunes_similar_pairs(seed, percent, split_fraction):
    sets = generate_set_families(seed)
    blocks = [int(n > split_fraction * len(sets)) for n in range(len(sets))]
    expected = {
        pair
        for pair in similar_pairs(sets, percent)
        if (blocks[pair[0]], blocks[pair[1]]) == (0, blocks[-1])
    }
    assert sorted(tile(sets, percent, blocks).all_links()) == sorted(expected)


def test_bitmap_collisions_do_not_drop_edges():
    large_set = set(range(5000))
    sets = [
        large_set,
        large_set - set(range(500)),
        large_set - set(range(4499, 5000)),
        *({n} for n in range(6000, 6400)),
    ]
    assert list(tile(sets, 90).all_links()) == [(0, 1, 4500)]


def test_bitmap_filter_prunes_pairs_that_pass_size_filter():
    shared_tokens = set(range(80))
    sets = [
        shared_tokens | {1000 * (1 + n // 2) + offset for offset in range(20)}
        for n in range(400)
    ]
    assert len(list(tile(sets, 90).all_links())) == 200
    assert sum(map(len, tile(sets, 90).candidates())) < 0.02 * math.comb(len(sets), 2)


def test_near_duplicate_cluster_needs_linear_comparisons():
    cluster = tile([set(range(200)) - {n % 200} | {1000 + n} for n in range(3000)], 90)
    with patch("numpy.intersect1d", wraps=np.intersect1d) as intersect_spy:
        assert len(list(cluster.spanning_links())) == 2999 == intersect_spy.call_count


def test_edge_cases_and_threshold_pairs_match_brute_force(spark):
    words = [f"w{n}" for n in range(104)]
    # Documents 101 and 102 share exactly 80 and 79 of the 100 shingles in document 100.
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (100, " ".join(words)),
        (101, " ".join(words[:84])),
        (102, " ".join(words[21:])),
    ]
    result_df = find_jaccard_components(with_clashing_columns(documents(spark, rows)))
    assert collect_tuples(result_df) == brute_force_groups(rows, JaccardJoinConfig())
    assert collect_tuples(result_df.where("doc_id >= 100"), "component_id") == [
        (100,),
        (100,),
        (102,),
    ]


def test_tree_with_multiple_materialized_levels_matches_brute_force(
    spark, large_input_plans
):
    rows = generate_variants_and_chain()
    config = JaccardJoinConfig(3, 90, block_tokens=500)
    assert collect_tuples(
        find_jaccard_components(documents(spark, rows), config)
    ) == brute_force_groups(rows, config)


def test_similarity_graph_contains_each_edge_once(spark):
    rows = [*generate_variants_and_chain(), (900, None), (901, "")]
    sets = [
        set(zip(words, words[1:], words[2:]))
        for words in (split_words(ascii_lower(text)) for _, text in rows)
    ]
    endpoints = [node for *pair, _ in similar_pairs(sets, 90) for node in pair]
    counts_df = count_neighbors(
        build_similarity_graph(
            documents(spark, rows), JaccardJoinConfig(3, 90, block_tokens=1500)
        )
    )
    assert collect_tuples(counts_df, "doc_id", "n_links") == [
        (doc_id, endpoints.count(n)) for n, (doc_id, _) in enumerate(rows)
    ]


def test_templated_pages_just_below_threshold_are_pruned_at_root(spark):
    template = " ".join(f"w{n}" for n in range(200))
    rows = [
        (n, template + "".join(f" page{n}word{k}" for k in range(14)))
        for n in range(600)
    ]
    recorded_counts = []
    original_block_pairs = jaccard_join._block_pairs

    def spy_block_pairs(levels, *args):
        recorded_counts.append(
            (levels[-1].count(), original_block_pairs(levels[:1], *args).count())
        )
        return original_block_pairs(levels, *args)

    with patch.object(jaccard_join, "_block_pairs", spy_block_pairs):
        result_df = find_jaccard_components(
            documents(spark, rows), JaccardJoinConfig(3, 90, block_tokens=16_000)
        )
    assert result_df.where("component_size = 1").count() == 600
    assert recorded_counts == [(10, 0), (10, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, "all alone")]], ids=["no rows", "no candidates"]
)
def test_handles_input_without_similar_pairs(spark, rows):
    assert collect_tuples(
        find_jaccard_components(documents(spark, rows))
    ) == brute_force_groups(rows, JaccardJoinConfig())
