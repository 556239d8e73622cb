"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from __future__ import annotations

from collections import defaultdict


def find_connected_components(edges) -> list[tuple]:
    """Return each node with its component's minimum node, size and number of distinct links."""
    links_by_node = defaultdict(set)
    nodes_by_link = defaultdict(set)
    for node, link in edges:
        links_by_node[node] |= {link} - {None}
        nodes_by_link[link].add(node)
    result = {}
    for start in links_by_node:
        component, expanded = set(), {start}
        while start not in result and expanded != component:
            component = expanded
            links = {link for node in component for link in links_by_node[node]}
            expanded = component | {
                node for link in links for node in nodes_by_link[link]
            }
        result |= {
            node: (node, min(component), len(component), len(links))
            for node in component
        }
    return list(result.values())


def summarize_dependencies(nodes) -> list[tuple]:
    """Return each node's direct and transitive dependency counts, BFS depth and cycle flag."""
    direct_deps = {
        node: {
            other
            for other, _, provided in nodes
            if other != node and set(required) & set(provided)
        }
        for node, required, _ in nodes
    }
    result = []
    for node in direct_deps:
        visited, frontier, depth = {node}, {node}, 0
        while (
            frontier := {
                other for current in frontier for other in direct_deps[current]
            }
            - visited
        ):
            visited |= frontier
            depth += 1
        on_cycle = any(node in direct_deps[other] for other in visited)
        result.append((node, len(direct_deps[node]), len(visited) - 1, depth, on_cycle))
    return result


def compute_study_stages(
    prerequisites: dict[int, set], outcomes: dict[int, set]
) -> dict[int, int | None]:
    """Assign each discipline in a plan its earliest stage, or ``None`` if it is unreachable."""
    stages = dict.fromkeys(prerequisites)
    for stage in range(1, len(prerequisites) + 1):
        assigned_ids = {wp_id for wp_id in prerequisites if stages[wp_id]}
        for wp_id in prerequisites.keys() - assigned_ids:
            provider_sets = [
                {
                    other
                    for other in prerequisites
                    if other != wp_id and topic in outcomes[other]
                }
                for topic in prerequisites[wp_id]
            ]
            if all(
                providers & assigned_ids for providers in provider_sets if providers
            ):
                stages[wp_id] = stage
        if stage not in stages.values():
            break
    return stages
