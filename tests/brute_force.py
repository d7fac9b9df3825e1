"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable


def find_connected_components(edges: Iterable[tuple]) -> list[list]:
    """Return a graph's connected components as sorted lists, ordered by smallest node."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(nodes) for nodes in set(map(frozenset, component_by_node.values()))
    )
