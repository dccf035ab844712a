"""Prefix filtering to find candidate pairs among many similar documents, such as the pages of one site.

Shingles are ordered from rarest to most common. The first shingle that two documents share bounds their overlap, since
only it and later shingles can be common to both (the prefix and position filters of Xiao et al. 2008). This bound
produces no false negatives. Documents that share only a template first overlap too late in the order, so they never
become candidates.

Pairs are not enumerated. Each document belongs to one block and is replicated to the blocks that hold a possible match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from macroloom.functions.sql import over
from macroloom.operators.partitioning import Materialize, skew_join
from macroloom.operators.reshape import aggregate, with_columns


def compute_prefix_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be the first a document shares with a match that has a different ``label``.

    ``shingle_sets`` has ``node``, ``label``, ``block`` and the array ``shingles``. The result has one row per document
    and prefix ``shingle``, with the document's ``size`` and ``reach``: the maximum size of a match whose first shared
    shingle is this one.
    """
    postings = shingle_sets.selectExpr(
        "node",
        "label",
        "block",
        "size(shingles) AS size",
        "explode(shingles) AS shingle",
    )
    doc_frequencies = aggregate(
        postings,
        ["shingle"],
        {"n_holders": "count(1)", "is_shared": "min(label) < max(label)"},
    )
    shared = skew_join(
        postings,
        doc_frequencies.where("is_shared").drop("is_shared"),
        ["shingle"],
        "inner",
    )
    ranked = with_columns(
        shared,
        {"rest": f"bigint(row_number() {over(['node'], 'n_holders DESC, shingle')})"},
    )
    max_match_size = f"rest * {100 + percent} DIV {percent} - size AS reach"
    prefixes = ranked.where(f"100 * rest >= {percent}L * size")
    return prefixes.selectExpr(
        "node", "label", "block", "size", "shingle", max_match_size
    )


def find_candidate_blocks(prefixes: DataFrame, scratch: Materialize) -> DataFrame:
    """Return one row per document and candidate block (``opposite``), with the prefix ``shingles`` that matched.

    For each shingle, documents with its most frequent label are only matched against documents with other labels, so a
    large duplicate cluster is never self-joined.
    """
    bounds_aggs = {
        "n_holders": "count(1)",
        "least_size": "min(size)",
        "most_reach": "max(reach)",
    }
    block_bounds = aggregate(prefixes, ["shingle", "label", "block"], bounds_aggs)
    label_counts = aggregate(
        block_bounds, ["shingle", "label"], {"n_holders": "sum(n_holders)"}
    )
    label_aggs = {
        "main_label": "max(struct(n_holders, label)).label",
        "n_labels": "count(1)",
    }
    multi_label_shingles = scratch(
        aggregate(label_counts, ["shingle"], label_aggs)
        .where("n_labels > 1")
        .drop("n_labels")
    )

    probe_side = with_columns(
        skew_join(prefixes, multi_label_shingles, ["shingle"], "inner"),
        {"in_main": "label = main_label"},
    )
    index_side = skew_join(
        block_bounds, multi_label_shingles, ["shingle"], "inner"
    ).selectExpr(
        *("shingle", "label", "block AS opposite", "least_size", "most_reach"),
        "explode(if(label = main_label, array(false), array(false, true))) AS in_main",
    )
    block_aggs = {
        "least_size": "min(least_size)",
        "most_reach": "max(most_reach)",
        "only_label": "if(min(label) = max(label), min(label), NULL)",
    }
    join_keys = ["shingle", "in_main"]
    joined = skew_join(
        probe_side,
        aggregate(index_side, [*join_keys, "opposite"], block_aggs),
        join_keys,
        "inner",
    )
    candidates = joined.where(
        "size <= most_reach AND least_size <= reach AND NOT label <=> only_label"
    )
    return aggregate(
        candidates,
        ["node", "opposite"],
        {"shingles": "collect_list(shingle)", "reach": "max(reach)"},
    )
