"""Distributed connected components for edge lists of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macroloom.operators.partitioning import Materialize, skew_join
from macroloom.operators.reshape import aggregate

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, scratch: Materialize, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``links`` is an edge list with two columns of node IDs. Each task first contracts its local edges. Large-star and
    small-star steps (Kiveris et al. 2014) then merge components across tasks until the graph is a star forest. These
    steps use only aggregations and joins, so no task has to collect a node's adjacency list.
    """
    links = scratch(links.toDF("node", "root"))
    return _contract_until_converged(
        links,
        lambda df, n_tasks: df.repartition(n_tasks, "node", "root"),
        scratch,
        links_per_task,
    )


def components_by_core(
    links: DataFrame, scratch: Materialize, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute :func:`connected_components` for edges that already form stars within the task or tile that produced them.

    Most nodes then have only outgoing edges and can skip the star steps. These run only on the core subgraph of nodes
    with incoming edges, which is contracted locally without repartitioning.
    """
    oriented_edge_exprs = ("greatest(node, root) AS node", "least(node, root) AS root")
    links = scratch(
        links.toDF("node", "root")
        .where("node != root")
        .selectExpr(*oriented_edge_exprs)
    )
    parents = aggregate(links, ["node"], {"parent": "min(root)"})
    bridging_edges = (
        skew_join(links, parents, ["node"])
        .where("root != parent")
        .selectExpr("root AS node", "parent")
    )
    core_parent_edges = parents.join(
        links.selectExpr("root AS node").distinct(), "node", "left_semi"
    )
    core_edges = scratch(
        bridging_edges.union(core_parent_edges).distinct().toDF("node", "root")
    )
    contract_fn = partial(_contract_batches, most_links=2 * links_per_task)
    core_roots = _contract_until_converged(
        core_edges,
        lambda df, n_tasks: df.coalesce(n_tasks),
        scratch,
        links_per_task,
        contract_fn,
    )
    joined_df = skew_join(
        parents, core_roots.withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined_df.selectExpr("node", "coalesce(root, parent) AS root").union(
        core_roots.join(parents, "node", "left_anti")
    )


def contract_partitions(links: DataFrame) -> DataFrame:
    """Apply :func:`contract_to_stars` to the edges within each partition, without a shuffle."""
    return links.toDF("node", "root").mapInArrow(
        partial(_contract_batches, most_links=EDGES_PER_TASK), EDGE_SCHEMA
    )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a minimal set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_batches(
    batches: Iterator[pa.RecordBatch], most_links: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`contract_to_stars` to a task's edges in chunks of about ``most_links``."""
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < most_links
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        links = pa.Table.from_batches(buffered)
        yield pa.record_batch(
            list(contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())),
            ["node", "root"],
        )


def _contract_until_converged(
    links: DataFrame,
    partition_fn: Callable[[DataFrame, int], DataFrame],
    scratch: Materialize,
    links_per_task: int,
    contract_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = _contract_batches,
) -> DataFrame:
    """Partition the edges, contract them locally and run the star steps, repeating until they form a star forest."""
    while True:
        n_tasks = max(1, math.ceil(links.count() / links_per_task))
        links = scratch(
            partition_fn(links, n_tasks).mapInArrow(contract_fn, EDGE_SCHEMA)
        )
        if _is_star_forest(links):
            return links
        links = scratch(_small_star(scratch(_large_star(links))))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    node_stats = aggregate(
        endpoints, ["member"], {"points": "bool_or(points)", "n_links": "count(1)"}
    )
    return node_stats.where("points AND n_links > 1").count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its ``root`` points to, if there is one."""
    min_neighbours = aggregate(
        links, ["node"], {"lowest": "min(root)"}
    ).withColumnRenamed("node", "root")
    return skew_join(links, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its out-neighbours to the smallest of those neighbours."""
    joined_df = skew_join(
        links, aggregate(links, ["node"], {"lowest": "min(root)"}), ["node"]
    )
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
