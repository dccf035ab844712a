"""Near-duplicate detection with SetSketch registers: LSH banding, likelihood estimation, then exact verification.

Documents with the same shingle set are collapsed into one node. Nodes that match on a band of registers share a
bucket, and each bucket is resolved in two rounds without enumerating all its pairs:

1. Every member is compared with the bucket's leader (its first node). This takes linear time and connects most of a
   duplicate cluster.
2. If a bucket still spans several components, they are compared with each other wherever prefix filtering on their
   rarest shingles allows a match. This finds all remaining edges.

Both rounds work in tiles of bounded size, so a large bucket is spread over many tasks and never truncated. A pair
belongs to one tile, regardless of how many buckets it shares. Each tile is screened on registers first; text is only
joined in for the exact comparison of members with a likely match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from macroloom.llm.frames import map_groups, with_struct_fields
from macroloom.llm.graph import EDGE_SCHEMA, connected_components
from macroloom.llm.pinned import IndexedRows
from macroloom.llm.prefix_filter import find_candidate_blocks, compute_prefix_shingles
from macroloom.llm.setsketch import SetSketch
from macroloom.llm.shingles import SimilarityRule
from macroloom.llm.words import make_text_udf
from macroloom.operators.partitioning import (
    Materialize,
    materialize,
    scratch_tables,
    skew_join,
)
from macroloom.operators.reshape import aggregate, with_columns

# Probability that two documents exactly at the threshold share no band. It drops steeply above the threshold.
FALSE_NEGATIVE_RATE = 1e-6
# A document occupies one block slot (the ``seats`` column) per this many shingles.
SHINGLES_PER_SLOT = 2048


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_seats: int = 256
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``percent``.

    Each document is represented as its set of ``shingle_words``-word shingles, with A-Z lower-cased; a shorter document
    forms a single shingle. Returns, for every input row, ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's
    smallest ``doc_id``), ``kept`` (true for that document) and ``component_size``. A task compares two blocks of about
    ``block_seats`` typical-length documents at a time; this setting does not affect the result.

    A null or wordless text has no shingles and matches nothing. Texts of any length are compared in full. A null
    ``doc_id`` sorts last. Exactly one row per cluster is kept, even with duplicate rows or ids. Other columns are
    ignored, and empty input returns no rows.
    """
    indexed = IndexedRows(docs.select("doc_id", "text"), ["doc_id", "text"])
    return _compute_dedup_results(
        indexed, _build_similarity_rule(shingle_words, percent), block_seats
    ).drop("place")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_seats: int = 256
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns. The full rows are not shuffled."""
    indexed = IndexedRows(docs, ["doc_id", "text"])
    results = _compute_dedup_results(
        indexed, _build_similarity_rule(shingle_words, percent), block_seats
    )
    return indexed.where(results.selectExpr("place", "kept AS flag")).select("row.*")


def _build_similarity_rule(shingle_words: int, percent: int) -> SimilarityRule:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word at least, and the similarity must be above 0 and at most 100 percent."
        )
    return SimilarityRule(
        shingle_words,
        percent,
        SetSketch.for_similarity(percent / 100, FALSE_NEGATIVE_RATE),
    )


def _compute_dedup_results(
    docs: IndexedRows, rule: SimilarityRule, block_seats: int
) -> DataFrame:
    with scratch_tables(docs.rows.sparkSession) as scratch:
        sketches = scratch(_compute_sketches(docs.rows, rule).drop("text"))
        shingle_set_keys = ["set_digest", "n_shingles", "registers"]
        nodes = scratch(
            aggregate(
                sketches.where("n_shingles > 0"),
                shingle_set_keys,
                {"node": "min(place)"},
            )
        )
        members = scratch(_find_shared_buckets(nodes, rule.sketch))

        candidate_flags = sketches.selectExpr("place", "false AS flag").union(
            members.selectExpr("node", "true")
        )
        candidates = scratch(
            _compute_sketches(docs.where(candidate_flags), rule).withColumnRenamed(
                "place", "node"
            )
        )
        roots = _find_components(members, candidates, rule, block_seats, scratch)

        digest_roots = nodes.join(roots, "node", "left").selectExpr(
            "set_digest", "coalesce(root, node) AS root"
        )
        doc_roots = skew_join(
            sketches.drop("registers"), digest_roots, ["set_digest"]
        ).drop("set_digest")
        return materialize(
            _assign_component_ids(
                scratch(with_columns(doc_roots, {"root": "coalesce(root, place)"}))
            )
        )


def _compute_sketches(rows: DataFrame, rule: SimilarityRule) -> DataFrame:
    sketch_udf = make_text_udf(
        rule.summarize, "n_shingles bigint, set_digest binary, registers binary"
    )
    return with_struct_fields(
        rows.selectExpr("place", "row.doc_id", "string(row.text) AS text"),
        sketch_udf("text"),
    )


def _find_shared_buckets(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return one row per node and band that collides with another node, with the bucket's ``leader`` and totals."""
    width = sketch.band_width
    band_hashes = ", ".join(
        f"xxhash64({n}, substring(registers, {n * width + 1}, {width}))"
        for n in range(sketch.bands)
    )
    slots_expr = f"int(ceil(n_shingles / {SHINGLES_PER_SLOT})) AS seats"
    banded = nodes.selectExpr(
        "node", slots_expr, f"posexplode(array({band_hashes})) AS (band, bucket)"
    )
    bucket_aggs = {
        "leader": "min(node)",
        "n_members": "count(1)",
        "bucket_seats": "sum(seats)",
    }
    return skew_join(
        banded,
        aggregate(banded, ["bucket"], bucket_aggs).where("n_members > 1"),
        ["bucket"],
        "inner",
    )


def _find_components(
    members: DataFrame,
    candidates: DataFrame,
    rule: SimilarityRule,
    block_seats: int,
    scratch: Materialize,
) -> DataFrame:
    def find_edges(tiles: DataFrame) -> DataFrame:
        sketches = skew_join(
            tiles,
            candidates.select("node", "n_shingles", "registers"),
            ["node"],
            "inner",
        )
        schema = "tile bigint, node bigint, label bigint, partners array<bigint>"
        likely_matches = map_groups(sketches, "tile", rule.screen, schema)
        texts = skew_join(
            likely_matches, candidates.select("node", "text"), ["node"], "inner"
        )
        return map_groups(texts, "tile", rule.verify, EDGE_SCHEMA)

    followers = members.where("node != leader")
    roots = connected_components(
        find_edges(_build_leader_tiles(followers, block_seats)), scratch
    )
    labelled = scratch(
        with_columns(
            followers.join(roots, "node", "left"), {"label": "coalesce(root, node)"}
        )
    )
    unresolved = scratch(_assign_blocks(_find_unresolved_nodes(labelled), block_seats))
    return connected_components(
        roots.union(
            find_edges(_build_component_tiles(unresolved, candidates, rule, scratch))
        ),
        scratch,
    )


def _build_leader_tiles(followers: DataFrame, block_seats: int) -> DataFrame:
    """Build tiles of a leader and one block of its followers. A pair sharing several buckets is in only one tile."""
    tile_expr = (
        f"xxhash64(bucket, pmod(xxhash64(node), ceil(bucket_seats / {block_seats})))"
    )
    pairs = aggregate(
        followers, ["leader", "node"], {"tile": f"min_by({tile_expr}, band)"}
    )
    tile_members = pairs.selectExpr(
        "tile", "stack(2, leader, true, node, false) AS (node, asks)"
    ).distinct()
    return with_columns(tile_members, {"answers": "NOT asks", "label": "node"})


def _find_unresolved_nodes(labelled: DataFrame) -> DataFrame:
    """Return the nodes in any bucket whose followers span several components.

    Each row has the ``leaders`` the node was already compared with, and ``crowd``, the label of the largest component
    in those unresolved buckets.
    """
    component_sizes = aggregate(
        labelled.where("n_members > 2"), ["bucket", "label"], {"seats": "sum(seats)"}
    )
    buckets = aggregate(
        component_sizes,
        ["bucket"],
        {"largest": "max(struct(seats, label))", "n_labels": "count(1)"},
    )
    with_bucket_stats = skew_join(labelled, buckets.where("n_labels > 1"), ["bucket"])
    node_aggs = {"crowd": "max(largest).label", "leaders": "collect_set(leader)"}
    return aggregate(with_bucket_stats, ["node", "label", "seats"], node_aggs).where(
        "crowd IS NOT NULL"
    )


def _assign_blocks(unresolved: DataFrame, block_seats: int) -> DataFrame:
    """Assign each node a ``block``, separating members of the largest component (``crowd``) from non-members."""
    flagged = with_columns(unresolved, {"is_inside": "label = crowd"})
    group_keys = ["crowd", "is_inside"]
    block_counts = aggregate(
        flagged, group_keys, {"n_blocks": f"ceil(sum(seats) / {block_seats})"}
    )
    block_expr = "xxhash64(crowd, is_inside, pmod(xxhash64(node), n_blocks)) AS block"
    return skew_join(flagged, block_counts, group_keys, "inner").selectExpr(
        "node", "label", "leaders", block_expr
    )


def _build_component_tiles(
    unresolved: DataFrame,
    candidates: DataFrame,
    rule: SimilarityRule,
    scratch: Materialize,
) -> DataFrame:
    """Build tiles of two blocks, keeping only the members that may have a match in the other block."""
    texts = unresolved.join(candidates.select("node", "text"), "node")
    shingle_sets = with_struct_fields(
        texts, make_text_udf(rule.shingles, "shingles array<bigint>")("text")
    )
    prefixes = scratch(
        compute_prefix_shingles(
            scratch(shingle_sets.select("node", "label", "block", "shingles")),
            rule.percent,
        )
    )
    return skew_join(
        find_candidate_blocks(prefixes, scratch), unresolved, ["node"], "inner"
    ).selectExpr(
        "xxhash64(least(block, opposite), greatest(block, opposite)) AS tile",
        *(
            "node",
            "block <= opposite AS asks",
            "block >= opposite AS answers",
            "label",
            "leaders",
            "shingles",
            "reach",
        ),
    )


def _assign_component_ids(doc_roots: DataFrame) -> DataFrame:
    component_aggs = {
        "head": "min(struct(doc_id IS NULL, doc_id, place))",
        "component_size": "count(1)",
    }
    return skew_join(
        doc_roots, aggregate(doc_roots, ["root"], component_aggs), ["root"]
    ).selectExpr(
        "place",
        "doc_id",
        "n_shingles",
        "head.doc_id AS component_id",
        "place = head.place AS kept",
        "component_size",
    )
