"""Assign one origin's demand to its shortest paths. Runs inside tasks."""

from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

AdjacencyList = Mapping[str, Sequence[tuple[str, int]]]


def compute_link_loads(
    adjacency: AdjacencyList, origin: str, demand: Mapping[str, float]
) -> Iterator[tuple[str, str, float]]:
    """Yield ``(from, to, load)`` with each destination's demand split over all its shortest paths.

    ``adjacency`` maps a stage to its neighbours and their positive distances. Dijkstra's algorithm
    counts the shortest paths to each stage, then loads are accumulated in order of decreasing
    distance (Brandes, 2001).
    """
    distances = {origin: 0}
    parents = {origin: []}
    path_counts = {}
    queue, num_unreached = [(0, origin)], len(demand)
    while queue and num_unreached:
        distance, stage = heappop(queue)
        if stage in path_counts:
            continue
        path_counts[stage] = sum(map(path_counts.get, parents[stage])) or 1
        num_unreached -= stage in demand
        for neighbour, length in adjacency.get(stage, ()):
            new_distance = distance + length
            best_distance = distances.get(neighbour)
            if best_distance is None or new_distance < best_distance:
                distances[neighbour], parents[neighbour] = new_distance, [stage]
                heappush(queue, (new_distance, neighbour))
            elif new_distance == best_distance:
                parents[neighbour].append(stage)

    inflow = dict(demand)
    for stage in reversed(path_counts):
        if stage in inflow:
            for parent in parents[stage]:
                load = inflow[stage] * (path_counts[parent] / path_counts[stage])
                inflow[parent] = inflow.get(parent, 0) + load
                yield parent, stage, load
