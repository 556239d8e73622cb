"""Reachability and shortest-path distances in a dependency graph.

A node depends directly on every other node that offers a topic it needs. A topic offered by many
nodes (a *hub*) would pair each node that needs it with all of them and their transitive
dependencies, so hubs are excluded from the pairwise transitive closure. Instead, the nodes
reachable via hubs are counted once per distinct hub signature (the hubs a node reaches first, and
their distances). Each node then adjusts those counts using its own hub-free paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from planloom.functions.expressions import aliased_columns
from planloom.operators.joins import blocked_join, semi_join, skew_join, union_all
from planloom.operators.reuse import materialise, materialise_with_metrics

# A topic offered by more than this many nodes is a hub. Affects performance only, not results.
HUB_SIZE_THRESHOLD = 32


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` for every reachable ``source`` and ``target`` pair.

    ``edges`` must be distinct. A node on a cycle is paired with itself. While the frontier (the
    longest known paths) is small, each iteration doubles the search depth; otherwise it advances by
    one edge. Each iteration writes only the newly discovered pairs.
    """
    paths, metrics = materialise_with_metrics(
        edges.selectExpr("*", "1 AS distance"), frontier="count(*)"
    )
    edges = paths
    new_paths = paths
    n_edges = metrics["frontier"]
    depth = 1
    while metrics["frontier"]:
        is_small_frontier = metrics["frontier"] <= n_edges
        extended = _extend_paths(
            new_paths.filter(f"distance = {depth}"),
            paths if is_small_frontier else edges,
        )
        depth += depth if is_small_frontier else 1
        new_paths, metrics = materialise_with_metrics(
            _keep_shortest_paths(extended).join(
                paths, ["source", "target"], "left_anti"
            ),
            frontier=f"count_if(distance = {depth})",
        )
        paths = paths.union(new_paths)
    return paths


def summarise_upstream(
    nodes: DataFrame, hub_size: int = HUB_SIZE_THRESHOLD
) -> DataFrame:
    """Summarise each ``node``'s dependencies from its ``needs`` and ``offers`` arrays.

    Each array must hold distinct topics. The result has these columns per node:

    * ``n_direct`` and ``n_upstream``: the number of other nodes it depends on, directly and
      transitively;
    * ``max_distance``: the maximum shortest-path distance to those nodes, or 0 if there are none;
    * ``on_cycle``: whether it is on a cycle with at least one other node.
    """
    nodes = materialise(nodes)
    offers = nodes.selectExpr("node AS target", "explode(offers) AS topic")
    hub_flags = offers.groupBy("topic").agg(
        *aliased_columns(is_hub=f"count(*) > {hub_size}")
    )
    needs, metrics = materialise_with_metrics(
        skew_join(
            nodes.selectExpr("node AS source", "explode(needs) AS topic"),
            hub_flags,
            ["topic"],
        ),
        hub_needs="count_if(is_hub)",
    )
    edges = skew_join(needs.filter("NOT is_hub"), offers, ["topic"]).filter(
        "source <> target"
    )
    paths = shortest_paths(edges.select("source", "target").distinct())

    self_paths = nodes.selectExpr("node AS source", "node AS target", "0 AS distance")
    hub_free_paths = union_all(self_paths, paths.filter("source <> target"))
    cycle_nodes = paths.filter("source = target").select("source")
    if metrics["hub_needs"]:
        distance_counts, hub_cycle_nodes = _count_paths_via_hubs(
            hub_free_paths, needs.filter("is_hub"), offers
        )
        cycle_nodes = union_all(cycle_nodes, hub_cycle_nodes)
    else:
        distance_counts = hub_free_paths.selectExpr("source", "distance", "1L AS n")
    return (
        union_all(distance_counts, cycle_nodes.selectExpr("source", "true AS on_cycle"))
        .groupBy(*aliased_columns(node="source"))
        .agg(
            *aliased_columns(
                n_direct="sum(IF(distance = 1, n, 0))",
                n_upstream="sum(IF(distance > 0, n, 0))",
                max_distance="max(distance)",
                on_cycle="count(on_cycle) > 0",
            )
        )
    )


def _count_paths_via_hubs(
    hub_free_paths: DataFrame, hub_needs: DataFrame, offers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the node count ``n`` per source and ``distance``, and the sources on cycles via hubs.

    ``hub_free_paths`` must include each node's zero-length path to itself.
    """
    hub_in_edges = hub_needs.selectExpr("source", "topic AS target", "0 AS distance")
    hub_out_edges = semi_join(offers, hub_needs, ["topic"]).selectExpr(
        "topic AS source", "target", "1 AS distance"
    )
    entry_paths = materialise(
        _keep_shortest_paths(_extend_paths(hub_free_paths, hub_in_edges))
    )
    exit_paths = materialise(
        _keep_shortest_paths(_extend_paths(hub_out_edges, hub_free_paths))
    )
    hub_self_paths = hub_needs.selectExpr(
        "topic AS source", "topic AS target", "0 AS distance"
    )
    hub_to_hub = _weighted_transitive_closure(
        _keep_shortest_paths(hub_self_paths, _extend_paths(exit_paths, hub_in_edges))
    )
    hub_to_node = materialise(
        _keep_shortest_paths(_extend_paths(hub_to_hub, exit_paths))
    )

    # Nodes with the same entry hubs and distances reach the same nodes via hubs, so one leader
    # represents them. The signature is two hash sums, to avoid collecting a node's hubs in one row.
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, target, distance) AS DECIMAL(28,0)))"
        for seed in (1, 2)
    )
    signatures = entry_paths.groupBy("source").agg(
        *aliased_columns(way=f"array({', '.join(hash_sums)})")
    )
    leaders = signatures.groupBy("way").agg(*aliased_columns(leader="min(source)"))
    node_leaders = materialise(skew_join(signatures, leaders, ["way"]).drop("way"))
    leader_entry_paths = semi_join(
        entry_paths, node_leaders.filter("source = leader"), ["source"]
    )
    leader_paths = materialise(
        _keep_shortest_paths(_extend_paths(leader_entry_paths, hub_to_node)).toDF(
            "leader", "target", "far"
        )
    )

    leader_counts = leader_paths.groupBy(
        "leader", *aliased_columns(distance="far")
    ).agg(*aliased_columns(n="count(*)"))
    adjustments = skew_join(
        skew_join(hub_free_paths, node_leaders, ["source"], "left"),
        leader_paths,
        ["leader", "target"],
        "left",
    ).selectExpr(
        "source", "stack(2, least(distance, far), 1L, far, -1L) AS (distance, n)"
    )
    distance_counts = (
        union_all(
            skew_join(node_leaders, leader_counts, ["leader"]),
            adjustments.filter("distance IS NOT NULL"),
        )
        .groupBy("source", "distance")
        .agg(*aliased_columns(n="sum(n)"))
        .filter("n > 0")
    )

    # A hub's strongly connected component (SCC) holds the nodes that both reach it and are
    # reachable from it. It counts as a cycle only if it has at least two nodes.
    scc_members = materialise(
        semi_join(
            _keep_shortest_paths(_extend_paths(entry_paths, hub_to_hub)),
            hub_to_node.selectExpr("target AS source", "source AS target"),
            ["source", "target"],
        )
    )
    cyclic_hubs = scc_members.groupBy("target").count().filter("count > 1")
    return distance_counts, semi_join(scc_members, cyclic_hubs, ["target"]).select(
        "source"
    )


def _weighted_transitive_closure(edges: DataFrame) -> DataFrame:
    """Compute shortest paths over edges weighted by ``distance``, iterating until convergence."""
    metric_exprs = {"n_paths": "count(*)", "length": "sum(distance)"}
    edges, metrics = materialise_with_metrics(edges, **metric_exprs)
    paths, previous_metrics = edges, None
    while metrics != previous_metrics:
        previous_metrics = metrics
        paths, metrics = materialise_with_metrics(
            _keep_shortest_paths(paths, _extend_paths(paths, edges)), **metric_exprs
        )
    return paths


def _extend_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Concatenate paths that meet at a common node, salting the join for high-degree nodes."""
    return blocked_join(
        prefixes.selectExpr("source", "target AS via", "distance AS so_far"),
        suffixes.selectExpr("source AS via", "target", "distance"),
        ["via"],
    ).selectExpr("source", "target", "so_far + distance AS distance")


def _keep_shortest_paths(*paths: DataFrame) -> DataFrame:
    return (
        union_all(*paths)
        .groupBy("source", "target")
        .agg(*aliased_columns(distance="min(distance)"))
    )
