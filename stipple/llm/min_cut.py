"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def _bfs_levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of every node reachable from the source in the residual graph."""
    levels = {node: 0 for node, amount in enumerate(excess) if amount > 0}
    queue = list(levels)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's excess through the level graph until it is 0 or no augmenting path remains."""
    path = [start]
    while path and excess[start]:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[start], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[node] += flow
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()


def source_side(
    terminal_capacities: Sequence[tuple[int, int]],
    edges: Iterable[tuple[int, int, int]],
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    ``terminal_capacities`` holds each node's capacity from the source and to the sink. ``edges``
    holds undirected ``(u, v, capacity)`` triples. The maximum flow is computed with Dinic's
    algorithm. Ties between cuts go to the one with the smallest source side.
    """
    excess = [from_source - to_sink for from_source, to_sink in terminal_capacities]
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        levels = _bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(excess))]
        level_graph = {
            node: [
                neighbour
                for neighbour in residual[node]
                if levels.get(neighbour) == level + 1
            ]
            for node, level in levels.items()
        }
        for start in [node for node, level in levels.items() if not level]:
            _push_flow(start, excess, residual, level_graph)
