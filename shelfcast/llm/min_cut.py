"""Optimal binary labeling of graph nodes via max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize their total score minus the weight of the cut edges.

    A positive score is a capacity from the source, and a negative one a capacity to the sink. Flow
    is pushed along shortest augmenting paths until none remain, and the nodes still reachable from
    the source are selected. Ties are resolved in favor of the smallest selection.
    """
    excess = list(scores)
    capacity: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        capacity[u][v] = capacity[v][u] = capacity[u].get(v, 0) + weight

    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents, sinks = dict.fromkeys(queue), []
        for node in queue:
            for neighbor, residual in capacity[node].items():
                if residual and neighbor not in parents:
                    parents[neighbor] = node
                    (sinks if excess[neighbor] < 0 else queue).append(neighbor)
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            path, node, flow = [], sink, -excess[sink]
            while flow and (parent := parents[node]) is not None:
                path.append((parent, node))
                node, flow = parent, min(flow, capacity[parent][node])
            flow = min(flow, max(excess[node], 0))
            excess[node] -= flow
            excess[sink] += flow
            for parent, child in path:
                capacity[parent][child] -= flow
                capacity[child][parent] += flow
