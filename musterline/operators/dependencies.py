"""Build the dependency graph between segment filters and detect circular dependencies."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

from musterline.schemas import MEMBERSHIP_TABLES

SegmentKey = tuple[int, int]

MEMBERSHIP_TABLE_PATTERN = rf"(?i)\b({'|'.join(MEMBERSHIP_TABLES)})\b"

_SEGMENT_ID_COMPARISON_PATTERN = re.compile(
    r"(?i)\bsegment_id\s*(?:[=<>!]|IN\b|NOT\b|BETWEEN\b)"
)
_SEGMENT_ID_LITERAL_PATTERN = re.compile(
    r"(?i)(NOT[\s(]+(?:\w+\.)?)?\bsegment_id\s*"
    r"(?:=\s*(-?\d{1,38})(?![\w.]|\s*(?:[+*/%]|-(?!-)))|IN\s*\(((?:\s*-?\d{1,38}+\s*,?)++)\))"
)


def build_dependency_graph(
    filters: Mapping[SegmentKey, str],
) -> dict[SegmentKey, set[SegmentKey]]:
    """Map each segment in ``filters`` to the segments in ``filters`` whose membership it reads.

    A filter normally references segments with ``segment_id = 7`` or ``segment_id IN (7, 8)``. A
    filter that uses any other form is assumed to depend on all other segments of its tenant.
    """
    segments_by_tenant = defaultdict(set)
    for segment in filters:
        segments_by_tenant[segment[0]].add(segment)
    dependencies = {}
    for segment, sql in filters.items():
        literals = [
            single_id or id_list
            for negated, single_id, id_list in _SEGMENT_ID_LITERAL_PATTERN.findall(sql)
            if not negated
        ]
        referenced = {
            (segment[0], int(segment_id))
            for segment_id in re.findall(r"-?\d+", " ".join(literals))
        }
        table_refs = re.findall(MEMBERSHIP_TABLE_PATTERN, sql)
        comparisons = _SEGMENT_ID_COMPARISON_PATTERN.findall(sql)
        uses_only_literals = len(table_refs) <= len(literals) == len(comparisons)
        tenant_segments = segments_by_tenant[segment[0]]
        dependencies[segment] = (
            referenced & tenant_segments
            if uses_only_literals
            else tenant_segments - ({segment} - referenced)
        )
    return dependencies


def find_strongly_connected_components(
    dependencies: Mapping[SegmentKey, set[SegmentKey]],
) -> list[frozenset[SegmentKey]]:
    """Return the strongly connected components, dependencies first (Kosaraju's algorithm)."""
    dependents = defaultdict(set)
    for segment, upstream_segments in dependencies.items():
        for upstream in upstream_segments:
            dependents[upstream].add(segment)
    visited: set[SegmentKey] = set()
    postorder = [
        node
        for start in sorted(dependencies)
        for node in _dfs_postorder(start, dependents, visited)
    ]
    visited.clear()
    components = (
        frozenset(_dfs_postorder(start, dependencies, visited))
        for start in reversed(postorder)
    )
    return list(filter(None, components))


def _dfs_postorder(
    start: SegmentKey,
    edges: Mapping[SegmentKey, set[SegmentKey]],
    visited: set[SegmentKey],
) -> Iterator[SegmentKey]:
    """Yield unvisited segments reachable from ``start`` in DFS postorder, updating ``visited``."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(sorted(edges[start])))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(sorted(edges[next_node]))))
