"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or packed training.

1. Hash each turn and represent each conversation as a path of digests. No text is shuffled.
2. Sample splitters that range-partition the sorted paths into balanced shards. Broadcast the trie of the splitter
   paths (the skeleton).
3. Scan each sorted shard once, producing final rows for nodes outside the skeleton and partial counts for those in it.
4. Sum the partial counts in a single aggregation.

The number of stages is independent of trie depth, and skew is handled: a prefix or an entire conversation shared by a
third of the table is spread across a third of the shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macroloom.functions.sql import alias_expressions
from macroloom.llm.frames import map_rows
from macroloom.llm.skeleton import DIGEST_BYTES, SplitterTrie
from macroloom.llm.words import to_python_list
from macroloom.operators.partitioning import (
    get_heavy_key_threshold,
    materialize,
    scratch_tables,
    get_target_parallelism,
)
from macroloom.operators.reshape import aggregate, with_columns, union_all

# Upper bound on the number of non-root skeleton nodes, regardless of the input.
MAX_SKELETON_NODES = 1 << 20
MAX_SHARDS = 1 << 15
SAMPLES_PER_SHARD = 32

_NODE_COLUMNS = ("node_id", "parent_id", "depth", "n_tokens")
_COUNT_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_PARTS_SCHEMA = (
    "node_id binary, parent_id binary, depth bigint, n_tokens bigint, shard int, in_skeleton boolean, conv_id bigint, "
    "parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>"
)


class PrefixTrie(NamedTuple):
    """A prefix trie represented as two DataFrames.

    ``nodes`` has one row per distinct prefix of ``depth`` turns, including the root (depth 0). ``node_id`` is a
    deterministic digest of the prefix and ``parent_id`` is that of its parent. ``n_convs`` counts the conversations
    with this prefix, of which ``n_ends`` end at this node. ``conv_id`` is their minimum ID, and ``parent_conv_id`` is
    the parent's ``conv_id``. ``n_tokens`` is the size of the last turn and ``n_children`` is the number of child nodes.
    ``n_leaves`` (leaf count) and ``saved_tokens`` (tokens saved by sharing turns) cover the node and its descendants.

    ``endings`` lists the conversations that end at each node, split into bounded-length runs of ascending
    ``conv_ids``. Runs are ordered by ``run_no``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
    n_shards: int | None = None,
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id``, ``turn``, ``role`` and ``text`` columns, matching turns on role and text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. ``tokens`` is a SQL
    expression for the size of a turn, in code points by default. ``n_shards`` defaults to a value derived from the
    input size and does not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by text digest. Duplicate rows count
    as repeated turns. A null role or text is treated as empty and a null size as 0; rows with a null ``conv_id`` are
    dropped. Texts are compared by 128-bit digest without truncation, and a conversation's digests must fit in one task.
    Other columns are ignored. Empty input produces no nodes, not even a root.
    """
    spark = turns.sparkSession
    with scratch_tables(spark) as scratch:
        paths = scratch(_build_paths(turns, conversations, tokens))
        partial_nodes = materialize(
            _build_partial_nodes(
                paths, SplitterTrie.of(_sample_splitters(paths, n_shards))
            )
        )
    with_end_counts = with_columns(partial_nodes, {"n_ends": "bigint(size(ends))"})
    local_nodes = with_end_counts.where("NOT in_skeleton").select(
        *_NODE_COLUMNS, "conv_id", "parent_conv_id", *_COUNT_COLUMNS
    )
    agg_exprs = {
        "conv_id": "min(conv_id)",
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
    }
    skeleton_nodes = aggregate(
        with_end_counts.where("in_skeleton"), _NODE_COLUMNS, agg_exprs
    )
    # Safe to broadcast: the row count is bounded by MAX_SKELETON_NODES.
    parents = F.broadcast(
        skeleton_nodes.selectExpr("node_id AS parent_id", "conv_id AS reduced_conv_id")
    )
    joined = union_all(local_nodes, skeleton_nodes).join(parents, "parent_id", "left")
    nodes = with_columns(
        joined, {"parent_conv_id": "coalesce(parent_conv_id, reduced_conv_id)"}
    ).select(*local_nodes.columns)
    return PrefixTrie(
        nodes,
        partial_nodes.where("size(ends) > 0").selectExpr(
            "node_id", "shard AS run_no", "ends AS conv_ids"
        ),
    )


def with_last_turn(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn by joining to the trie's source table.

    Both are null for the root. This shuffles text, so filter to the nodes of interest first.
    """
    matched_turns = _hash_turns(turns, "0").join(nodes, "conv_id", "left_semi")
    depth_expr = (
        "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY step)) AS depth"
    )
    return nodes.join(
        matched_turns.selectExpr("conv_id", depth_expr, "step.role", "text"),
        ["conv_id", "depth"],
        "left",
    )


def with_ending_digest(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated IDs that end at each node.

    Use it to compare two builds node by node. A node's runs are hashed incrementally and never held in memory at once.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple[bytes, str]]:
        for node_id, node_runs in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for run_no, (_, ids) in enumerate(node_runs):
                digest.update(("," * bool(run_no) + ids).encode())
            yield node_id, digest.hexdigest()

    runs = with_columns(
        trie.endings, {"conv_ids": "array_join(cast(conv_ids AS array<string>), ',')"}
    )
    sorted_runs = (
        runs.repartition("node_id")
        .sortWithinPartitions("node_id", "run_no")
        .drop("run_no")
    )
    joined = trie.nodes.join(
        map_rows(sorted_runs, compute_digests, "node_id binary, ends_sha256 string"),
        "node_id",
        "left",
    )
    return with_columns(joined, {"ends_sha256": "coalesce(ends_sha256, sha2('', 256))"})


def _hash_turns(turns: DataFrame, tokens: str) -> DataFrame:
    """Return each turn's ``conv_id``, ``text`` and ``step``, a struct that holds its digest and sorts in turn order."""
    string_exprs = {name: f"coalesce(string({name}), '')" for name in ("role", "text")}
    columns = {
        "conv_id": "bigint(conv_id)",
        "turn": "turn",
        **string_exprs,
        "n_tokens": f"coalesce(bigint({tokens}), 0)",
    }
    digest_expr = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * DIGEST_BYTES})"
    cleaned = turns.where("conv_id IS NOT NULL").selectExpr(*alias_expressions(columns))
    return cleaned.selectExpr(
        "conv_id",
        "text",
        f"struct(turn, role, unhex({digest_expr}) AS digest, n_tokens) AS step",
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: str
) -> DataFrame:
    steps = _hash_turns(turns, tokens).drop("text")
    if conversations is not None:
        steps = union_all(
            steps, conversations.selectExpr("bigint(conv_id) AS conv_id").dropna()
        )
    path_expr = "unhex(array_join(transform(steps, step -> hex(step.digest)), ''))"
    grouped = aggregate(steps, ["conv_id"], {"steps": "sort_array(collect_list(step))"})
    return grouped.selectExpr(
        "conv_id", f"{path_expr} AS path", "steps.n_tokens AS sizes"
    )


def _sample_splitters(
    paths: DataFrame, n_shards: int | None
) -> list[tuple[bytes, int]]:
    """Select evenly spaced splitters from a sample of conversations weighted by node count.

    Each path is truncated to its splitters' share of ``MAX_SKELETON_NODES`` turns. Sampling and truncation only affect
    shard boundaries, not the result.
    """
    spark = paths.sparkSession
    weight_expr = "size(sizes) + 1"
    n_nodes = paths.selectExpr(f"sum({weight_expr})").first()[0] or 1
    n_shards = min(
        n_shards
        or max(
            get_target_parallelism(spark),
            math.ceil(n_nodes / get_heavy_key_threshold(spark)),
        ),
        MAX_SHARDS,
    )
    n_samples = SAMPLES_PER_SHARD * n_shards
    sample_key = f"pmod(xxhash64(conv_id), {2**53}) / {2**53} / ({weight_expr})"
    sample = (
        paths.where(f"{sample_key} < {n_samples} / {n_nodes}")
        .orderBy(F.expr(sample_key))
        .limit(2 * n_samples)
    )
    bucketed = sample.selectExpr(
        "path", "conv_id", f"ntile({n_shards}) OVER (ORDER BY path, conv_id) AS tile"
    )
    splitters = aggregate(
        bucketed.where("tile > 1"), ["tile"], {"first": "min(struct(path, conv_id))"}
    ).select("first.*")
    truncated_path = f"substring(path, 1, size(conv_ids) * {DIGEST_BYTES * (MAX_SKELETON_NODES // n_shards)})"
    by_path = aggregate(
        splitters, ["path"], {"conv_ids": "collect_list(conv_id)"}
    ).selectExpr(truncated_path, "conv_ids")
    return [
        (bytes(path), conv_id)
        for path, conv_ids in by_path.collect()
        for conv_id in conv_ids
    ]


def _build_partial_nodes(paths: DataFrame, skeleton: SplitterTrie) -> DataFrame:
    # Broadcast a plain tuple: broadcasts don't ship class definitions, and this package isn't installed on executors.
    skeleton_bc = paths.sparkSession.sparkContext.broadcast(tuple(skeleton))
    to_row = attrgetter(*StructType.fromDDL(_NODE_PARTS_SCHEMA).names)

    @F.arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            map(
                SplitterTrie(*skeleton_bc.value).shard_of,
                to_python_list(path),
                conv_id.to_pylist(),
            ),
            pa.int32(),
        )

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        shards = (
            (shard, (row[1:] for row in shard_rows))
            for shard, shard_rows in groupby(rows, itemgetter(0))
        )
        return map(
            to_row,
            chain.from_iterable(
                SplitterTrie(*skeleton_bc.value).node_parts(*shard) for shard in shards
            ),
        )

    sharded_paths = paths.select(
        assign_shard("path", "conv_id").alias("shard"), "conv_id", "path", "sizes"
    )
    sorted_paths = sharded_paths.repartitionById(
        skeleton.n_shards, "shard"
    ).sortWithinPartitions("shard", "path", "conv_id")
    return map_rows(sorted_paths, process_partition, _NODE_PARTS_SCHEMA)
