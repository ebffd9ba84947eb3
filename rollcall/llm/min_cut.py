"""Minimum s-t cuts for the small, nearly linear graphs formed by the blocks of a page."""

from collections import Counter
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node to
    the sink. `edges` are undirected (node, node, capacity) tuples. Flow is pushed along shortest augmenting paths. When
    a search fails to reach the sink, every node it visited is assigned to the source side and never searched again.
    """
    excess = list(terminal_capacities)
    is_source_side = [False] * len(terminal_capacities)
    residual = [Counter() for _ in terminal_capacities]
    for a, b, capacity in edges:
        residual[a][b] += capacity
        residual[b][a] += capacity

    def find_augmenting_path(start: int) -> list[int]:
        """Return a shortest augmenting path from `start` in reverse order, or an empty list if there is none."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = [node]
                while path[-1] != start:
                    path.append(predecessors[path[-1]])
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not is_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            is_source_side[node] = True
        return []

    for start in range(len(terminal_capacities)):
        while (
            excess[start] > 0
            and not is_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            path_edges = list(zip(path[1:], path))
            flow = min(
                excess[start],
                -excess[path[0]],
                *(residual[a][b] for a, b in path_edges),
            )
            excess[start] -= flow
            excess[path[0]] += flow
            for a, b in path_edges:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side
