"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import prefix_trie as module
from macroloom.llm.prefix_trie import (
    build_prefix_trie,
    with_ending_digest,
    with_last_turn,
)
from macroloom.llm.skeleton import DIGEST_BYTES, SplitterTrie
from tests.llm.corpora import LONG_TEXT, sort_rows, with_clashing_columns
from tests.llm.tries import NODE_COLUMNS, build_trie_nodes
from tests.support import make_df, collect_tuples

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return make_df(
        spark, TURN_SCHEMA, random.Random(0).sample(rows, len(rows))
    ).repartition(3)


def branching_conversations():
    """Generate skewed conversations: a third are identical, and the rest branch at every turn."""
    rng = random.Random(0)
    choices = [("user", "hi"), ("user", "héllo 😀"), ("assistant", "hi")]
    samples = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(200)] + [
        tuple(choices) * 2
    ] * 100
    return dict(zip(rng.sample(range(-50, 2000), len(samples)), samples))


@given(st.lists(st.text("abc", max_size=4), min_size=1, max_size=25), st.data())
@settings(deadline=None, max_examples=300)
def test_partial_aggregates_match_brute_force_for_any_splitters(words, data):
    paths = sorted(
        ("".join(letter * DIGEST_BYTES for letter in word).encode(), n)
        for n, word in enumerate(words)
    )
    splitters = data.draw(st.dictionaries(st.sampled_from(paths), st.integers(0, 5)))
    skeleton = SplitterTrie.of(
        (path[: depth * DIGEST_BYTES], conv_id)
        for (path, conv_id), depth in splitters.items()
    )
    parts_by_node = defaultdict(list)
    for shard in range(skeleton.n_shards):
        rows = [
            (n, path, [1] * len(words[n]))
            for path, n in paths
            if skeleton.shard_of(path, n) == shard
        ]
        for part in skeleton.node_parts(shard, rows):
            parts_by_node[part.node_id].append(part)
    assert all(
        len(parts) == 1 or parts[0].in_skeleton for parts in parts_by_node.values()
    )
    actual = [
        (
            min(part.conv_id for part in parts),
            parts[0].depth,
            *(sum(getattr(p, name) for p in parts) for name in COUNT_COLUMNS),
        )
        for parts in parts_by_node.values()
    ]
    expected = build_trie_nodes(
        {n: tuple(("user", letter) for letter in word) for n, word in enumerate(words)}
    )
    assert sorted(actual) == sorted((*node[:2], *node[3:-1]) for node in expected)


@pytest.mark.parametrize("n_shards", [1, 24])
def test_nodes_match_brute_force_and_duplicates_are_balanced_across_shards(
    spark, n_shards
):
    conversations = branching_conversations()
    trie = build_prefix_trie(make_turns_df(spark, conversations), n_shards=n_shards)
    assert collect_tuples(with_ending_digest(trie), *NODE_COLUMNS) == sort_rows(
        build_trie_nodes(conversations)
    )
    shard_sizes = Counter(
        run_no
        for run_no, _ in collect_tuples(trie.endings, "run_no", "explode(conv_ids)")
    )
    assert (
        len(shard_sizes) == n_shards
        and max(shard_sizes.values()) < 2 * len(conversations) / n_shards
    )


def test_truncating_splitters_does_not_change_nodes(spark):
    conversations = branching_conversations()
    with patch.object(module, "MAX_SKELETON_NODES", 12):
        trie = build_prefix_trie(make_turns_df(spark, conversations), n_shards=12)
    assert collect_tuples(with_ending_digest(trie), *NODE_COLUMNS) == sort_rows(
        build_trie_nodes(conversations)
    )


def test_edge_case_rows(spark):
    rows = [
        *[(1, 5, "user", "a"), (1, None, None, None), (1, 5, "user", "a")],
        *[(2, 0, "", ""), (2, 1, "user", "a"), (2, 1, "assistant", LONG_TEXT)],
        *[
            (3, 0, "us", "era"),
            (-(2**63), 0, "user", "a"),
            (None, 0, "user", "left out"),
        ],
        *[(4, 0, "", ""), (4, 1, "assistant", LONG_TEXT + "!")],
    ]
    expected = {
        1: (("", ""), ("user", "a"), ("user", "a")),
        2: (("", ""), ("assistant", LONG_TEXT), ("user", "a")),
        3: (("us", "era"),),
        4: (("", ""), ("assistant", LONG_TEXT + "!")),
        -(2**63): (("user", "a"),),
        10: (),
        9: (),
    }
    turns_df = with_clashing_columns(make_df(spark, TURN_SCHEMA, rows)).selectExpr(
        "*", "1 AS step", "2 AS depth"
    )
    trie = build_prefix_trie(
        turns_df, make_df(spark, "conv_id int", [(10,), (9,), (9,), (1,), (None,)])
    )
    assert collect_tuples(with_ending_digest(trie), *NODE_COLUMNS) == sort_rows(
        build_trie_nodes(expected)
    )
    for conv_id, depth, *turn in collect_tuples(
        with_last_turn(trie.nodes, turns_df), "conv_id", "depth", "role", "text"
    ):
        assert tuple(turn) == (expected[conv_id][depth - 1] if depth else (None, None))


def test_custom_token_counts_and_parent_ids(spark):
    turns_df = make_turns_df(
        spark, {n: (("user", "one two three"), ("assistant", str(n))) for n in range(4)}
    )
    nodes_df = build_prefix_trie(turns_df, tokens="size(split(text, ' '))").nodes
    assert collect_tuples(
        nodes_df.where("depth < 2"), "depth", "n_tokens", "saved_tokens"
    ) == [(0, 0, 9), (1, 3, 9)]
    assert collect_tuples(
        nodes_df.where("depth = 2"), "parent_id"
    ) == 4 * collect_tuples(nodes_df.where("depth = 1"), "node_id")


def test_empty_input_produces_no_nodes(spark):
    assert with_ending_digest(
        build_prefix_trie(make_df(spark, TURN_SCHEMA, []))
    ).isEmpty()
