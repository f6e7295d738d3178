"""Brute-force reference implementation of connected components."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component by checking every pair of nodes."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
