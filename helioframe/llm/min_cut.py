"""Binary labelling of a small graph using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_partition(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node
    to the sink. Edges between nodes are undirected. Each node's excess flow is pushed along shortest augmenting
    paths to nodes with remaining sink capacity. Once no such node is reachable, all visited nodes are permanently
    disconnected from the sink, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for node in range(len(excess)):
        while excess[node] > 0 and not on_source_side[node]:
            predecessors, deficit_node = _search(node, residual, excess, on_source_side)
            if deficit_node is None:
                for visited_node in predecessors:
                    on_source_side[visited_node] = True
                break
            path, head = [], deficit_node
            while head != node:
                path.append((predecessors[head], head))
                head = predecessors[head]
            flow = min(
                excess[node],
                -excess[deficit_node],
                *(residual[tail][head] for tail, head in path)
            )
            excess[node] -= flow
            excess[deficit_node] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _search(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        tail = queue.popleft()
        for head, capacity in residual[tail].items():
            if capacity > 0 and head not in predecessors and not on_source_side[head]:
                predecessors[head] = tail
                if excess[head] < 0:
                    return predecessors, head
                queue.append(head)
    return predecessors, None
