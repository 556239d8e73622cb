"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the path length. Between iterations,
each task contracts the edges in its partition and leaf nodes are pruned, so every iteration runs on
a smaller graph.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns
from planloom.operators.joins import skew_join
from planloom.operators.reuse import materialise, materialise_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches of edges that a task contracts at a time, to bound its memory usage.
BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its connected component.

    Both ``edges`` and the result have the integer columns ``node`` and ``parent``. The root
    (minimum id) of a component has no row of its own.
    """
    edges = _contract_partitions(edges.filter("node <> parent"))
    unconverged_nodes, metrics = materialise_with_metrics(
        _find_unconverged_nodes(edges), n_nodes="count(*)"
    )
    if not metrics["n_nodes"]:
        return edges
    core_edges, leaf_edges = (
        skew_join(edges, unconverged_nodes, ["node"], how) for how in ("semi", "anti")
    )
    roots = connected_components(_small_star(_large_star(core_edges)))
    leaf_roots = skew_join(leaf_edges, roots.toDF("parent", "root"), ["parent"], "left")
    return materialise(
        roots.union(leaf_roots.selectExpr("node", "coalesce(root, parent)"))
    )


def group_by_shared_links(
    pairs: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members that are transitively connected by shared links. Null links connect nothing.

    Returns each member with its group's ``group_id`` (the minimum member), ``n_members`` and
    ``n_links`` (distinct links). Members are connected to each link's minimum member rather than
    pairwise.
    """
    pairs = materialise(
        pairs.selectExpr(f"{member_col} AS node", f"{link_col} AS link").distinct()
    )
    link_roots = (
        pairs.groupBy("link")
        .agg(*aliased_columns(parent="min(node)"))
        .filter("link IS NOT NULL")
    )
    parents = connected_components(
        skew_join(pairs, link_roots, ["link"]).select("node", "parent")
    )

    # Count each link once by attributing it to its minimum member.
    link_counts = pairs.selectExpr("node", "0 AS n").union(
        link_roots.selectExpr("parent", "1")
    )
    members = materialise(
        link_counts.groupBy("node")
        .agg(*aliased_columns(n="sum(n)"))
        .join(parents, "node", "left")
        .selectExpr(f"node AS {member_col}", "coalesce(parent, node) AS group_id", "n")
    )
    group_sizes = members.groupBy("group_id").agg(
        *aliased_columns(n_members="count(*)", n_links="sum(n)")
    )
    return skew_join(members.drop("n"), group_sizes, ["group_id"])


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in an in-memory edge list and the minimum id connected to each."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        ids, root_ids = find_local_components(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch(
            {"node": ids[ids != root_ids], "parent": root_ids[ids != root_ids]}
        )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, so that every edge points to a smaller id."""
    rebalanced = edges.hint("rebalance", "parent")
    return materialise(
        rebalanced.mapInArrow(_contract_batches, "node BIGINT, parent BIGINT")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_parents = (
        edges.groupBy("node")
        .agg(*aliased_columns(least="min(parent)"))
        .toDF("parent", "least")
    )
    return skew_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    edges = edges.distinct()
    min_parents = edges.groupBy("node").agg(*aliased_columns(least="min(parent)"))
    return (
        skew_join(edges, min_parents, ["node"])
        .selectExpr("IF(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or with both a parent and children.

    The result is empty once every component is a star.
    """
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    connection_counts = endpoints.groupBy("node").agg(
        *aliased_columns(n="sum(is_child) + 1 - min(is_child)")
    )
    return connection_counts.filter("n > 1").select("node")
