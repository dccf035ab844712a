"""Exact Jaccard similarity self-join on word shingles, using a dual-tree traversal of a signature tree.

The tree's leaves are the distinct shingle sets. Each node stores the bitwise OR of its sets' token bitmaps and the
range of their sizes, which give an upper bound on the overlap between any two sets from a pair of nodes. The traversal
starts with the root paired with itself and prunes node pairs whose bound is below the threshold.

ORing unrelated sets quickly saturates a bitmap, so pruning is only effective when similar sets are adjacent. Leaves
are therefore sorted by neighborhood: a group of sets connected by shared :mod:`~macroloom.llm.pigeonhole` digests.
Matches never cross neighborhoods, so tokens that occur only once in a neighborhood are excluded from the bitmaps.

Consecutive leaves are grouped into blocks of bounded size. From the root down to the blocks, each level is a DataFrame
and each traversal step is a join. Each remaining block pair is a tile, which a single task traverses down to the set
pairs. Every set pair belongs to at most one tile, and there is no approximation, sampling or truncation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from macroloom.functions.sql import alias_expressions
from macroloom.llm.frames import with_struct_fields
from macroloom.llm.graph import EDGE_SCHEMA, components_by_core, contract_partitions
from macroloom.llm.pigeonhole import compute_partition_digests
from macroloom.llm.pinned import IndexedRows
from macroloom.llm.shingles import compute_shingle_sets
from macroloom.llm.signature_tree import (
    BOUND_AGGREGATIONS,
    SIGNATURE_SCHEMA,
    Tile,
    may_link,
    deserialize_signatures,
    serialize_signature,
)
from macroloom.llm.words import make_text_udf
from macroloom.operators.partitioning import (
    Materialize,
    materialize,
    scratch_tables,
    skew_join,
    with_exclusive_running_total,
)
from macroloom.operators.reshape import aggregate, with_columns

FAN_OUT = 16
# Fixed per-set overhead, in tokens, counted toward the block size. This limits the number of tiny sets per block.
TOKENS_PER_SET = 64


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the join. Two documents match if their Jaccard similarity is at least ``percent`` percent.

    Each shingle has ``shingle_words`` words; a shorter text yields a single shingle of all its words. A-Z are
    lowercased, and shingles are compared as 64-bit hashes. Each task holds two blocks of about ``block_tokens``
    shingles at a time; the block size does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_tokens: int = 1 << 17

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_tokens < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles and blocks can't be empty, and the similarity must be 1 to 100 percent."
            )


class SimilarityGraph(NamedTuple):
    """The similarity graph of a corpus, with identical shingle sets collapsed into equivalence classes.

    ``members`` holds each input row's ``doc_id``, ``n_shingles`` and ``class_no`` (the ID of its set). ``pairs`` holds
    one row per matching pair of classes: ``left_class``, ``right_class`` and their intersection size, ``overlap``.
    """

    members: DataFrame
    pairs: DataFrame


def find_jaccard_components(
    docs: DataFrame, rule: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    For every input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and
    ``component_size``. Pairs that are already connected are skipped, so a large cluster of near-duplicates is
    processed in linear time.

    A null text or one without words has no shingles and matches nothing. Texts are never truncated. Duplicate rows are
    treated as duplicate documents, and ``component_id`` is null only if every ``doc_id`` in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        members, shingle_sets = _build_equivalence_classes(docs, rule, scratch)
        # Comparing only adjacent blocks fully resolves small neighborhoods and connects most of a large cluster.
        leaves = _assign_leaf_positions(
            with_columns(shingle_sets, {"root": "bigint(NULL)"}), rule, scratch
        )
        adjacent_edges = _find_spanning_edges(
            _build_candidate_tiles(
                leaves, shingle_sets, rule, scratch, neighbours_only=True
            ),
            rule.percent,
        )
        roots = scratch(components_by_core(adjacent_edges, scratch))

        leaves = _assign_leaf_positions(
            _find_unresolved_sets(leaves, roots), rule, scratch
        )
        remaining_edges = _find_spanning_edges(
            _build_candidate_tiles(leaves, shingle_sets, rule, scratch), rule.percent
        )
        assignments = scratch(
            _resolve_roots(
                _resolve_roots(members, roots),
                components_by_core(remaining_edges, scratch),
            )
        )

        components = aggregate(
            assignments,
            ["node"],
            {"component_id": "min(doc_id)", "component_size": "count(1)"},
        )
        return materialize(
            skew_join(assignments, components, ["node"]).select(
                "doc_id", "n_shingles", *components.columns[1:]
            )
        )


def build_similarity_graph(
    docs: DataFrame, rule: JaccardJoinConfig = JaccardJoinConfig()
) -> SimilarityGraph:
    """Find all edges between distinct shingle sets. The edge count is quadratic in a near-duplicate cluster's size.

    Edge cases are handled as in :func:`find_jaccard_components`; each text without shingles gets its own class.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        members, shingle_sets = _build_equivalence_classes(docs, rule, scratch)
        leaves = _assign_leaf_positions(
            with_columns(shingle_sets, {"root": "bigint(NULL)"}), rule, scratch
        )
        pairs = _find_all_edges(
            _build_candidate_tiles(leaves, shingle_sets, rule, scratch), rule.percent
        )
        return SimilarityGraph(
            materialize(members.withColumnRenamed("node", "class_no")),
            materialize(pairs),
        )


def count_neighbors(graph: SimilarityGraph) -> DataFrame:
    """Return ``members`` with ``n_links``, the number of other rows each row matches, including its duplicates."""
    class_sizes = aggregate(
        graph.members, ["class_no"], {"n_rows": "count(1)"}
    ).withColumnRenamed("class_no", "partner")
    directed_edges = graph.pairs.selectExpr(
        "stack(2, left_class, right_class, right_class, left_class) AS (class_no, partner)"
    )
    neighbor_sizes = (
        skew_join(directed_edges, class_sizes, ["partner"])
        .select("class_no", "n_rows")
        .union(class_sizes)
    )
    return skew_join(
        graph.members,
        aggregate(neighbor_sizes, ["class_no"], {"n_links": "sum(n_rows) - 1"}),
        ["class_no"],
    )


def _build_equivalence_classes(
    docs: DataFrame, rule: JaccardJoinConfig, scratch: Materialize
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate shingle sets. Return each row with its set's ``node`` ID, and the candidate sets with their tokens."""
    shingle_size = rule.shingle_words
    percent = rule.percent

    def summarize(texts: pa.Array) -> tuple[list, list, pa.Array]:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            compute_partition_digests(shingle_sets, percent),
        )

    def tokenize(texts: pa.Array) -> tuple[list]:
        return (
            [
                tokens.view(np.int64)
                for tokens in compute_shingle_sets(texts, shingle_size)
            ],
        )

    indexed_docs = IndexedRows(docs.select("doc_id", "text"), ["doc_id", "text"])
    summary_col = make_text_udf(
        summarize, "n_shingles bigint, set_digest binary, parts array<bigint>"
    )("row.text")
    summaries = scratch(
        with_struct_fields(
            indexed_docs.rows.select("place", "row.doc_id", "row"), summary_col
        ).drop("row")
    )
    non_empty = summaries.where("n_shingles > 0")
    with_representative = skew_join(
        summaries,
        aggregate(non_empty, ["set_digest"], {"first": "min(place)"}),
        ["set_digest"],
    )
    members = scratch(
        with_representative.selectExpr(
            "doc_id", "n_shingles", "coalesce(first, place) AS node"
        )
    )

    neighborhoods = _assign_neighborhoods(
        aggregate(non_empty, ["set_digest", "parts"], {"node": "min(place)"}), scratch
    )
    annotated_docs = indexed_docs.attach(
        summaries.select("place").join(
            neighborhoods.withColumnRenamed("node", "place"), "place", "left"
        )
    )
    candidates = annotated_docs.selectExpr(
        "place AS node", "verdict.neighbourhood", "row.text"
    ).where("neighbourhood IS NOT NULL")
    shingle_sets = scratch(
        with_struct_fields(
            candidates, make_text_udf(tokenize, "tokens array<bigint>")("text")
        ).drop("text")
    )
    return members, scratch(_drop_unshared_tokens(shingle_sets, percent))


def _assign_neighborhoods(distinct_sets: DataFrame, scratch: Materialize) -> DataFrame:
    """Return the ``neighbourhood`` of each ``node`` that shares a digest with another node."""
    digests = distinct_sets.selectExpr("node", "explode(parts) AS part")
    shared_digests = aggregate(
        digests, ["part"], {"first": "min(node)", "n_sets": "count(1)"}
    ).where("n_sets > 1")
    edges = (
        skew_join(digests, shared_digests, ["part"], "inner")
        .where("node != first")
        .select("node", "first")
    )
    roots = components_by_core(contract_partitions(edges.repartition("node")), scratch)
    return roots.selectExpr(
        "explode(array(node, root)) AS node", "root AS neighbourhood"
    ).distinct()


def _drop_unshared_tokens(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Drop tokens unique to one set in a neighborhood, then drop sets with too few left to reach the threshold."""
    tokens = shingle_sets.selectExpr(
        "node", "neighbourhood", "explode(tokens) AS token"
    )
    token_counts = aggregate(
        tokens, ["neighbourhood", "token"], {"node": "min(node)", "n_sets": "count(1)"}
    )
    unshared_tokens = aggregate(
        token_counts.where("n_sets = 1"), ["node"], {"private": "collect_list(token)"}
    )
    columns = {
        "n_shingles": "bigint(size(tokens))",
        "tokens": "coalesce(array_except(tokens, private), tokens)",
    }
    trimmed = shingle_sets.join(unshared_tokens, "node", "left").selectExpr(
        "node", "neighbourhood", *alias_expressions(columns)
    )
    stats_exprs = {"n_shareable": "size(tokens)", "least_token": "array_min(tokens)"}
    return with_columns(trimmed, stats_exprs).where(
        f"100L * n_shareable >= {percent} * n_shingles"
    )


def _assign_leaf_positions(
    shingle_sets: DataFrame, rule: JaccardJoinConfig, scratch: Materialize
) -> DataFrame:
    """Assign each set a leaf ``position``, a ``block`` and a ``label`` (its ``root``, or its ``node`` if it has none).

    Within a neighborhood, sets are sorted by size bucket, then by known component, then by minimum token, which
    similar sets usually share. This keeps the bounds of each tree node tight.
    """
    set_metadata = shingle_sets.select(
        "node", "root", "neighbourhood", "n_shingles", "n_shareable", "least_token"
    )
    sort_keys = [
        "neighbourhood",
        "size_class",
        "root",
        "least_token",
        "n_shareable",
        "node",
    ]
    bucketed = with_columns(
        set_metadata,
        {"size_class": "floor(8 * ln(n_shingles))", "label": "coalesce(root, node)"},
    )
    with_offsets = with_exclusive_running_total(
        bucketed, sort_keys, f"n_shareable + {TOKENS_PER_SET}", scratch
    )
    leaves = with_columns(
        with_offsets,
        {"position": "total_before", "block": f"total_before DIV {rule.block_tokens}"},
    )
    return scratch(leaves.drop("root", "size_class", "total_before"))


def _resolve_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``node`` with its root, if it has one."""
    return with_columns(
        skew_join(members, roots, ["node"]), {"node": "coalesce(root, node)"}
    ).drop("root")


def _find_unresolved_sets(leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the sets, with their ``root``, of neighborhoods that span over two blocks and are not fully connected."""
    with_roots = leaves.join(roots, "node", "left")
    label_expr = "coalesce(root, node)"
    unresolved_agg = {
        "is_open": f"max(block) - min(block) > 1 AND min({label_expr}) < max({label_expr})"
    }
    unresolved = aggregate(with_roots, ["neighbourhood"], unresolved_agg).where(
        "is_open"
    )
    return skew_join(with_roots, unresolved, ["neighbourhood"], "left_semi")


def _find_spanning_edges(tiles: GroupedData, percent: int) -> DataFrame:
    def search_tile(tile_sets: pa.Table) -> pa.Table:
        return _to_arrow_table(
            Tile(tile_sets, percent).spanning_links(), ["node", "root"]
        )

    return tiles.applyInArrow(search_tile, EDGE_SCHEMA)


def _find_all_edges(tiles: GroupedData, percent: int) -> DataFrame:
    def search_tile(tile_sets: pa.Table) -> pa.Table:
        return _to_arrow_table(
            Tile(tile_sets, percent).all_links(),
            ["left_class", "right_class", "overlap"],
        )

    return tiles.applyInArrow(
        search_tile, "left_class bigint, right_class bigint, overlap bigint"
    )


def _to_arrow_table(rows: Iterator[tuple], column_names: list[str]) -> pa.Table:
    return pa.table(
        list(np.fromiter(rows, (np.int64, len(column_names))).T), column_names
    )


def _build_candidate_tiles(
    leaves: DataFrame,
    shingle_sets: DataFrame,
    rule: JaccardJoinConfig,
    scratch: Materialize,
    neighbours_only: bool = False,
) -> GroupedData:
    """Build the signature tree, traverse it to the block level, and group the sets by candidate block pair."""
    leaves_with_tokens = leaves.join(shingle_sets.select("node", "tokens"), "node")
    pairs = _block_pairs(
        _levels(leaves_with_tokens, scratch), rule.percent, neighbours_only
    )
    tile_blocks = pairs.selectExpr(
        "*", "explode(array_distinct(array(left_no, right_no))) AS block"
    )
    tile_sets = skew_join(tile_blocks, leaves_with_tokens, ["block"], "inner").where(
        "neighbourhood BETWEEN first_shared AND last_shared"
    )
    return tile_sets.groupBy("left_no", "right_no")


def _levels(leaves: DataFrame, scratch: Materialize) -> list[DataFrame]:
    """Return one DataFrame per tree level, from the root to the blocks. The parent of ``n`` is ``n DIV FAN_OUT``."""

    def compute_signature(block: pa.Table) -> pa.Table:
        return pa.table({"node_no": block["block"][:1], **serialize_signature(block)})

    levels = [
        scratch(
            leaves.groupBy("block").applyInArrow(
                compute_signature, f"node_no bigint, {SIGNATURE_SCHEMA}"
            )
        )
    ]
    max_node_no = levels[0].selectExpr("max(node_no)").first()[0]
    agg_exprs = {
        "bitmap": "bitmap_or_agg(bitmap)",
        **{
            name: f"{agg_func}({name})" for name, agg_func in BOUND_AGGREGATIONS.items()
        },
    }
    while max_node_no:
        parents = with_columns(levels[-1], {"node_no": f"node_no DIV {FAN_OUT}"})
        levels.append(scratch(aggregate(parents, ["node_no"], agg_exprs)))
        max_node_no //= FAN_OUT
    return levels[::-1]


def _block_pairs(
    levels: list[DataFrame], percent: int, neighbours_only: bool
) -> DataFrame:
    """Return the block pairs that are not pruned at any level, with the range of neighborhoods each pair shares."""

    @F.arrow_udf("boolean")
    def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            may_link(
                deserialize_signatures(left), deserialize_signatures(right), percent
            )
        )

    def prune_pairs(pairs: DataFrame, level: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            nodes = level.selectExpr(
                f"node_no AS {side}_no", f"struct(* EXCEPT (node_no)) AS {side}_node"
            )
            pairs = skew_join(pairs, nodes, [f"{side}_no"], "inner")
        return pairs.where(is_candidate_pair("left_node", "right_node")).selectExpr(
            "left_no",
            "right_no",
            "right_node.least_neighbourhood AS first_shared",
            "left_node.most_neighbourhood AS last_shared",
        )

    root, *lower_levels = levels
    pairs = prune_pairs(
        root.selectExpr("node_no AS left_no", "node_no AS right_no"), root
    )
    for level in lower_levels:
        # The number of pairs multiplies at every level, so repartition to balance the load.
        pairs = pairs.repartition("left_no", "right_no")
        for side in ("left_no", "right_no"):
            pairs = with_columns(
                pairs,
                {
                    side: f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
                },
            )
        pairs = prune_pairs(
            pairs.where(
                f"right_no - left_no {'IN (0, 1)' if neighbours_only else '>= 0'}"
            ),
            level,
        )
    return pairs
